"""A hand-sized catalog in dump form, written as tab-separated files.

``|`` stands for the tab.  The rows are made up for the tests; they pin NULL
handling, ties, thresholds and the cleaning policy of the report questions.
"""

from __future__ import annotations

from pathlib import Path

FILES = {
    "name.basics.tsv": """nconst|primaryName|birthYear|deathYear|primaryProfession|knownForTitles
n1|Ada|1980|\\N|actress|t1,t2
n2|Bo|2007|\\N|actor|t1
n3|Cy|1960|2023|director,actor|t1
n4|\\N|1990|\\N|director|\\N
n5|Cy|\\N|\\N|director|t2
n6|Di|2022|\\N|\\N|\\N""",
    "title.basics.tsv": """tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres
t1|movie|Alpha|Alpha|0|2020|\\N|90|Drama,Comedy
t2|movie|Beta|Beta|\\N|2020|\\N|99|Action,Comedy,Drama
t3|movie|Gamma|Gamma|1|2019|\\N|100|Adult,Drama
t4|movie|Delta|Delta|0|2026|\\N|\\N|\\N
t5|tvSeries|Epsilon|Epsilon|0|2000|2010|30|Comedy
t6|tvSeries|Zeta|Zeta|0|1990|\\N|45|Drama
t7|short|Eta|Eta|1|2021|\\N|9|Adult
t8|tvEpisode|Theta|Theta|0|2020|\\N|30|Comedy
t9|movie|\\N|\\N|0|\\N|\\N|5|Action""",
    "title.ratings.tsv": """tconst|averageRating|numVotes
t1|8.0|500
t2|6.0|500
t3|5.0|101
t4|9.0|200
t5|7.5|1000
t6|4.0|100
t7|3.0|\\N""",
    "title.principals.tsv": """tconst|ordering|nconst|category|job|characters
t1|1|n1|actress|\\N|["Lead"]
t1|2|n1|self|\\N|\\N
t1|3|n2|actor|\\N|\\N
t1|4|n3|director|\\N|\\N
t1|5|n3|actor|\\N|\\N
t2|1|n1|actress|\\N|\\N
t2|2|n5|director|\\N|\\N
t2|3|n6|self|\\N|\\N
t3|1|n1|actress|\\N|\\N
t3|2|n2|actor|\\N|\\N
t3|3|n3|director|\\N|\\N
t4|1|n1|actress|\\N|\\N
t4|2|n4|director|\\N|\\N
t4|3|n2|actor|\\N|\\N
t5|1|n1|actress|\\N|\\N
t6|1|n1|actress|\\N|\\N
t7|1|n5|director|\\N|\\N
t8|1|n1|actress|\\N|\\N""",
    "title.crew.tsv": """tconst|directors|writers
t1|n3|n1
t2|n3,n5|\\N
t3|n2|\\N
t4|n4|\\N
t5|\\N|n1,n3""",
    "title.episode.tsv": """tconst|parentTconst|seasonNumber|episodeNumber
t8|t5|1|1
e2|t5|1|2
e3|t5|3|\\N
e4|t6|2|1
e5|t6|\\N|\\N""",
    "title.akas.tsv": """titleId|ordering|title|region|language|types|attributes|isOriginalTitle
t1|1|Alpha|US|en|dvd,festival|\\N|0
t1|2|Alpha One|US|en|working|reissue|0
t1|3|Alfa|UA|uk|\\N|\\N|0
t1|4|Alpha|\\N|\\N|original|\\N|1
t2|1|Beta|US|\\N|\\N|\\N|0
t3|1|Gamma|DE|de|\\N|\\N|\\N""",
}


def write_hand_catalog(folder: Path, drop_lines: dict[str, list[str]] | None = None) -> Path:
    """Write the catalog below ``folder``; ``drop_lines`` removes given lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in FILES.items():
        lines = text.split("\n")
        for gone in (drop_lines or {}).get(name, []):
            lines.remove(gone)
        (folder / name).write_text("\n".join(lines).replace("|", "\t") + "\n", encoding="utf-8")
    return folder
