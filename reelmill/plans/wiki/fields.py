"""Field names, aliases and column mappings for scraped film pages."""

# A film page has a director key and an IMDb link key, but no episode count key.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# Keys that hold a title in another language or script.
ALTERNATE_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)
ALTERNATE_TITLES = "alt_titles"

# Aliases of each standard field, highest precedence first. The standard name has the lowest precedence.
SYNONYMS = {
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Running time": ("Length",),
    "Release date": ("Released", "Release Date", "Original release"),
    "Composer(s)": ("Theme music composer", "Music by"),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
}

# Map each column of the cleaned table to the standard field it is derived from.
TEXT_COLUMNS = {"url": "url", "imdb_link": LINK_KEY, "title": "title"}
PARSED_COLUMNS = {
    "box_office": "Box office",
    "budget": "Budget",
    "release_date": "Release date",
    "running_time": "Running time",
}
LIST_COLUMNS = {
    "languages": "Language",
    "production_companies": "Production company(s)",
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}
COLUMN_FIELDS = TEXT_COLUMNS | PARSED_COLUMNS | LIST_COLUMNS


def get_field_aliases(field: str) -> tuple[str, ...]:
    """Return the source keys for a standard field, highest precedence first."""
    return (*SYNONYMS.get(field, ()), field)
