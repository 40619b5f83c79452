"""Field definitions of the scraped film records.

These key names, precedence orders and output names decide which scraped
values reach the movies table; they are data, not logic.
"""

# Alternative-title keys, folded out of a record into one alt_titles object,
# in the order they are listed there.
ALT_TITLE_KEYS = (
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew",
    "Hepburn", "Japanese", "Literally", "Mandarin", "McCune–Reischauer", "Original title",
    "Polish", "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional",
    "Yiddish",
)

# Synonym keys merged onto a target key: target -> source keys, highest
# precedence first; the target's own key ranks last.  The first key present
# wins, even when it holds JSON null.
SYNONYMS = {
    "Director": ("Directed by",),
    "Writer(s)": ("Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by"),
    "Producer(s)": ("Producer", "Produced by"),
    "Composer(s)": ("Theme music composer", "Music by"),
    "Editor(s)": ("Edited by",),
    "Distributor": ("Distributed by",),
    "Country": ("Country of origin",),
    "Running time": ("Length",),
    "Release date": ("Released", "Release Date", "Original release"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
}

# Output names of the merged fields.
MERGED_NAMES = {
    "Director": "director",
    "Writer(s)": "writers",
    "Producer(s)": "producers",
    "Composer(s)": "composers",
    "Editor(s)": "editors",
    "Distributor": "distributor",
    "Country": "country",
    "Running time": "running_time_text",
    "Release date": "release_date_text",
    "Production company(s)": "production_company",
}

# Keys a record needs (or must lack) to describe a film.
LINK_KEY = "imdb_link"
DIRECTOR_KEYS = ("Director", "Directed by")
SERIES_KEY = "No. of episodes"

# Raw money, date and duration keys, matched exactly.
BOX_OFFICE_KEY = "Box office"
BUDGET_KEY = "Budget"
RELEASE_DATE_KEY = "Release date"
RUNNING_TIME_KEY = "Running time"
RAW_VALUE_KEYS = (BOX_OFFICE_KEY, BUDGET_KEY, RELEASE_DATE_KEY, RUNNING_TIME_KEY)

# Plain keys copied to the cleaned records: key -> output name.
PLAIN_KEYS = {
    "url": "url",
    "title": "title",
    "imdb_link": "imdb_link",
    "Starring": "starring",
    "Cinematography": "cinematography",
    "Language": "language",
    "Based on": "based_on",
}


def precedence(target: str) -> tuple[str, ...]:
    """Keys of a merged field, highest precedence first."""
    return tuple(SYNONYMS[target]) + (target,)
