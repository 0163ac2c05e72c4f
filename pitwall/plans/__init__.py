"""Query plans over the stored timing tables.

Each public function takes DataFrames and parameters and returns a lazy
DataFrame; nothing here runs a Spark action.  `ENTRY` is the key every
per-car query groups by: (meeting_key, session_key, driver_number).
"""

ENTRY = ("meeting_key", "session_key", "driver_number")
SESSION = ("meeting_key", "session_key")
