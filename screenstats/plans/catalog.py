"""The seven loaded tables, the cleaning policy and views shared by questions."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstats.functions import transforms as tf
from screenstats.sources.schema import ALIASES, CREDITS, CREW, EPISODES, PEOPLE, RATINGS, TITLES, TableSpec
from screenstats.sources.tsv import load_table, read_dump

PERFORMER_CATEGORIES = ("self", "actor", "actress")


class Catalog:
    """The seven catalog tables in loaded form, built on first use.

    Each table is given as a DataFrame or as a function returning one; a
    job touching two tables never reads (or even resolves) the other five.
    """

    NAMES = ("titles", "ratings", "people", "credits", "crew", "episodes", "aliases")

    def __init__(self, **tables):
        unknown = set(tables) - set(self.NAMES)
        if unknown or len(tables) != len(self.NAMES):
            raise TypeError(f"a catalog needs exactly the tables {self.NAMES}")
        self._sources = tables
        self._built: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in Catalog.NAMES:
            raise AttributeError(name)
        if name not in self._built:
            source = self._sources[name]
            self._built[name] = source() if callable(source) else source
        return self._built[name]

    def replace(self, **changes) -> "Catalog":
        """A catalog with some tables replaced (values or functions)."""
        sources = {n: (lambda n=n: getattr(self, n)) for n in self.NAMES}
        sources.update(changes)
        return Catalog(**sources)

    def map(self, fn) -> "Catalog":
        """A catalog with ``fn`` applied to every table when it is first used."""
        return Catalog(**{n: (lambda n=n: fn(getattr(self, n))) for n in self.NAMES})

    def built(self) -> dict[str, DataFrame]:
        """The tables built so far."""
        return dict(self._built)


_SPECS: dict[str, TableSpec] = {
    "titles": TITLES,
    "ratings": RATINGS,
    "people": PEOPLE,
    "credits": CREDITS,
    "crew": CREW,
    "episodes": EPISODES,
    "aliases": ALIASES,
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def table_path(root: str, spec: TableSpec, fmt: str, spark: SparkSession | None = None) -> str:
    """Where a table lives below ``root``: ``title.basics.tsv`` for dumps (or
    ``title.basics.tsv.gz`` as delivered, when only that exists),
    ``title_basics.parquet`` for Parquet copies."""
    name = spec.dump_file if fmt == "tsv" else f"{spec.name}.parquet"
    path = f"{root.rstrip('/')}/{name}"
    if fmt == "tsv" and spark is not None and not _exists(spark, path) and _exists(spark, path + ".gz"):
        return path + ".gz"
    return path


def load_catalog(spark: SparkSession, root: str, *, fmt: str = "tsv", unquoted: bool = False) -> Catalog:
    """Load all seven tables found below ``root``; nothing is read yet.

    With ``unquoted``, double quotes in TSV dumps are ordinary characters."""
    return Catalog(
        **{
            attr: (lambda spec=spec: load_table(spark, spec, table_path(root, spec, fmt, spark), fmt=fmt, unquoted=unquoted))
            for attr, spec in _SPECS.items()
        }
    )


def convert_dumps(spark: SparkSession, dump_root: str, out_root: str, *, unquoted: bool = False) -> dict[str, str]:
    """Write Parquet copies of the seven dumps below ``dump_root`` (dump form:
    the dumps' columns and types) into ``out_root``, where every job can read
    them with ``fmt="parquet"``: filters and column pruning then reach the
    files, and the text is parsed once.  A gzipped dump can only be read by one
    task; its rows are then dealt out, so the copy has a file per core and later
    jobs read it in parallel.  Returns the written paths."""
    written = {}
    for spec in _SPECS.values():
        target = table_path(out_root, spec, "parquet")
        source = table_path(dump_root, spec, "tsv", spark)
        rows = read_dump(spark, spec, source, unquoted=unquoted)
        if source.endswith(".gz"):
            rows = rows.repartition(spark.sparkContext.defaultParallelism)
        rows.write.mode("errorifexists").parquet(target)
        written[spec.name] = target
    return written


def clean_titles(titles: DataFrame) -> DataFrame:
    """A missing adult flag becomes false; nothing else changes."""
    return tf.fill_defaults(titles, {"is_adult": False})


def clean_people(people: DataFrame) -> DataFrame:
    """People without a name are dropped; only id, name and birth year stay."""
    people = tf.require_values(people, "primary_name")
    return tf.drop_columns(people, ["death_year", "primary_profession", "known_for_titles"])


def clean_aliases(aliases: DataFrame) -> DataFrame:
    """Aliases without a region are dropped; only id, ordering, title and region stay."""
    aliases = tf.require_values(aliases, "region")
    return tf.drop_columns(aliases, ["language", "types", "attributes", "is_original_title"])


def clean_catalog(catalog: Catalog) -> Catalog:
    """The catalog's cleaning policy.  Nothing is deduplicated."""
    return catalog.replace(
        titles=lambda: clean_titles(catalog.titles),
        people=lambda: clean_people(catalog.people),
        aliases=lambda: clean_aliases(catalog.aliases),
    )


#: Tables that several report questions read, with the columns that they use.
SHARED = {
    "titles": ("tconst", "title_type", "primary_title", "is_adult", "start_year", "end_year", "runtime_minutes", "genres"),
    "ratings": ("tconst", "average_rating", "num_votes"),
    "people": ("nconst", "primary_name", "birth_year"),
    "credits": ("tconst", "nconst", "category"),
    "episodes": ("tconst", "parent_tconst", "season_number"),
    "aliases": ("title_id", "region"),
}


def persist_catalog(catalog: Catalog) -> Catalog:
    """Keep what several questions share (memory, then disk): the columns in SHARED.

    A table that one question reads alone is left to its own scan."""

    def keep(name: str, columns: tuple[str, ...]):
        return lambda: getattr(catalog, name).select(*columns).persist(StorageLevel.MEMORY_AND_DISK)

    return catalog.replace(**{name: keep(name, columns) for name, columns in SHARED.items()})


def release_catalog(catalog: Catalog) -> None:
    """Unpersist the tables of a persisted catalog that were used."""
    for df in catalog.built().values():
        df.unpersist()


def is_performer(category: Column | str = "category") -> Column:
    """Credit rows of on-screen people: self, actor or actress."""
    col = F.col(category) if isinstance(category, str) else category
    return col.isin(*PERFORMER_CATEGORIES)


def performer_credits(credits: DataFrame) -> DataFrame:
    return credits.filter(is_performer())


def recent(as_of_year: int | None, lookback: int) -> Column:
    """``start_year >= as_of_year - lookback``; the current year by default.

    Future years count as recent and a NULL year never does."""
    year = F.lit(as_of_year) if as_of_year is not None else F.year(F.current_date())
    return F.col("start_year") >= year - F.lit(lookback)
