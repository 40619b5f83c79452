"""Text patterns the film load recognises.

These values define which free-text money, date and duration forms are
understood; changing them changes results.  They use Python ``re`` syntax and
run on Java's regex engine, where ``(?U)`` makes ``\\s`` and ``\\d`` match the
Unicode classes (so ``\\s`` includes the no-break space) and ``(?i)`` ignores
case.
"""

# Film-database id: the letters tt followed by exactly seven ASCII digits.
IMDB_ID = r"tt[0-9]{7}"

# A dollar range: from the first "$" to the last dash (hyphen, em dash or en
# dash) that is not followed by a lower-case letter.  Replaced by "$" so that
# only the upper bound of the range remains.
MONEY_RANGE = r"\$.*[-—–](?![a-z])"

# A citation marker such as "[3]" and the whitespace after it.
CITATION = r"\[\d+\]\s*"

# Money form A: "$123.4 million" or "$1.2 billion" (also the misspelling "millon").
MONEY_FORM_A = r"\$\s*\d+\.?\d*\s*[mb]illi?on"

# Money form B: "$123,456,789" (commas or dots between groups of three digits),
# not directly followed by " million" or " billion".
MONEY_FORM_B = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"

# Full English month names, capitalised, in calendar order.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
_MONTH = "(?:" + "|".join(MONTH_NAMES) + ")"

# Date form 1: "July 14, 1995" (two-digit day from 10 to 39).
DATE_FORM_1 = _MONTH + r"\s[123]\d,\s\d{4}"
# Date form 2: "1995-07-14" with any single separator character.
DATE_FORM_2 = r"\d{4}.[01]\d.[123]\d"
# Date form 3: "July 1995".
DATE_FORM_3 = _MONTH + r"\s\d{4}"
# Date form 4: a bare four-digit year.
DATE_FORM_4 = r"\d{4}"

# Running time: hours and optional minutes ("1 hour 42", "1h 42m"), or minutes ("102 min").
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"

# Running-time shapes used only for coverage reports.
MINUTES_ONLY = r"^\d*\s*minutes$"
LEADING_M = r"^\d*\s*m"

# Java regex flags: Unicode classes, and Unicode classes ignoring case.
UNICODE = "(?U)"
UNICODE_IGNORE_CASE = "(?iU)"
