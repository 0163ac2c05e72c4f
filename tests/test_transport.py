"""HTTP transport behaviour with a stand-in for `urlopen` (no network or server is used).

Responses below are made up for the test.
"""

import io
import urllib.error

from pitwall.sources import transport as tr


class _Response(io.BytesIO):
    status = 200

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def _http_error(code, body=b'{"detail":"x"}'):
    return urllib.error.HTTPError("http://api.invalid", code, "err", {}, io.BytesIO(body))


def test_url_names_dataset_and_key():
    t = tr.HttpTransport("https://api.invalid/v1/")
    assert t.url("race_control", 9165) == "https://api.invalid/v1/race_control?session_key=9165&csv=true"


def test_retries_server_errors_then_succeeds(monkeypatch):
    calls = []

    def fake(url, timeout):
        calls.append(timeout)
        if len(calls) < 3:
            raise _http_error(502)
        return _Response(b"session_key\n9165\n")

    monkeypatch.setattr(tr.urllib.request, "urlopen", fake)
    monkeypatch.setattr(tr.time, "sleep", lambda s: None)
    status, body, error = tr.HttpTransport("https://api.invalid", timeout_seconds=5, retries=3).get("stints", 9165)
    assert (status, body, error) == (200, "session_key\n9165\n", None) and calls == [5, 5, 5]


def test_client_errors_are_not_retried(monkeypatch):
    calls = []

    def fake(url, timeout):
        calls.append(url)
        raise _http_error(404, b'{"detail":"Not Found"}')

    monkeypatch.setattr(tr.urllib.request, "urlopen", fake)
    status, body, error = tr.HttpTransport("https://api.invalid").get("tyres", 1)
    assert status == 404 and body == '{"detail":"Not Found"}' and len(calls) == 1


def test_connection_failures_end_as_error_rows(monkeypatch):
    def fake(url, timeout):
        raise urllib.error.URLError("unreachable")

    monkeypatch.setattr(tr.urllib.request, "urlopen", fake)
    monkeypatch.setattr(tr.time, "sleep", lambda s: None)
    status, body, error = tr.HttpTransport("https://api.invalid", retries=2).get("laps", 1)
    assert status is None and body is None and "unreachable" in error
