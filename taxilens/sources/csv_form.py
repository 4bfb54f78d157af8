"""The one CSV form that the library writes and reads, which loses nothing."""

from __future__ import annotations

# A quote inside a quoted field is doubled; nothing else is escaped.
CSV_FORM = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": "\0", "nullValue": "",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Fields may hold line breaks, so a file is read by one task; exports of any size consist of many files.
CSV_FILE_ROWS = 250_000
# What stands for an empty field while reading must differ from empty text.
CSV_READ = CSV_FORM | {"nullValue": "\0null", "emptyValue": "", "multiLine": True}
