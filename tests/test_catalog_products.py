"""Jobs over several tables: similar movies, documents, releases, matched lists and histories."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from screenstats import jobs
from screenstats.plans.rating_history import apply_to_history
from screenstats.plans.similar import LARGEST_SET, _frequent_pairs, similar_movies
from screenstats.sinks.releases import current_release, publish


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("frequent", [2, 100])
def test_similar_movies(spark, folder, frequent):
    catalog = jobs.catalog(spark, folder)
    titles = catalog.titles.where("title_type = 'movie'").select("tconst", "genres").collect()
    movies = {r.tconst: {("genre", g) for g in r.genres or []} for r in titles}
    for row in catalog.credits.select("tconst", "nconst").collect():
        if row.tconst in movies:
            movies[row.tconst].add(row.nconst)
    holders = defaultdict(list)
    for movie, features in movies.items():
        for feature in features:
            holders[feature].append(movie)
    weight = {f: math.log(len(movies) / len(m)) ** 2 for f, m in holders.items()}
    norm = {m: math.sqrt(sum(weight[f] for f in features)) for m, features in movies.items()}
    found = defaultdict(dict)
    for row in similar_movies(catalog.titles, catalog.credits, frequent=frequent).collect():
        found[row.tconst][row.similar_tconst] = row.similarity
    exact = good = 0
    for movie, features in movies.items():
        shared = Counter()
        for feature in features:
            for other in holders[feature]:
                shared[other] += weight[feature]
        scores = {o: s / (norm[movie] * norm[o]) for o, s in shared.items() if s > 0 and o != movie}
        best = sorted(scores.values(), reverse=True)[:10]
        assert len(found[movie]) <= len(best)
        assert all(similarity == pytest.approx(scores[o]) for o, similarity in found[movie].items())
        exact += len(best)
        good += sum(similarity >= best[-1] - 1e-12 for similarity in found[movie].values())
    assert good >= 0.99 * exact > 0


def test_movies_meet_only_those_that_can_reach_their_list(spark):
    """Made-up movies with up to eight frequent features; all pairs would be nearly 160,000."""
    chance, weight = random.Random(5), {f"f{i}": 1.0 + i for i in range(8)}
    movies = []
    for i in range(400):
        common = sorted(chance.sample(sorted(weight), chance.choice([1, 2, 2, 3, 3, 6])))
        norm = math.sqrt(sum(weight[f] for f in common) + chance.choice([0, 20, 90]) * chance.random())
        movies.append((f"m{i:03}", norm, [(f, weight[f]) for f in common]))
    columns = "tconst string, norm double, common array<struct<feature: string, weight: double>>"
    scores, met = defaultdict(dict), _frequent_pairs(spark.createDataFrame(movies, columns), 5).collect()
    for row in met:
        scores[row.tconst][row.similar_tconst] = max(row.both / row.norms, scores[row.tconst].get(row.similar_tconst, 0))
    for movie, norm, common in movies:
        exact = [sum(w for _, w in {*common} & {*c}) / (norm * n) for m, n, c in movies if m != movie]
        best = sorted(scores[movie].values(), reverse=True)[:5]
        if len(common) <= LARGEST_SET:
            assert best == pytest.approx(sorted(exact, reverse=True)[:5])
    assert len(met) < 25 * len(movies)


def test_documents_hold_every_row_of_a_title(spark, folder):
    def gathered(table, key, *columns):
        rows = defaultdict(list)
        for row in table.select(key, *columns).collect():
            rows[row[0]].append(row[1:])
        return rows

    def in_order(rows):  # NULL first, text by its UTF-8 bytes
        return sorted(set(rows), key=lambda r: [(v is not None, v.encode() if isinstance(v, str) else v or 0) for v in r])

    c = jobs.catalog(spark, folder)
    names = dict(c.people.select("nconst", "primary_name").collect())
    ratings, episodes = gathered(c.ratings, "tconst", "average_rating", "num_votes"), gathered(
        c.episodes, "tconst", "parent_tconst", "season_number", "episode_number"
    )
    crew, aliases = gathered(c.crew, "tconst", "directors"), gathered(c.aliases, "title_id", "region", "title")
    credits = gathered(c.credits, "tconst", "ordering", "nconst", "category", "characters")
    titles = {r.tconst: r for r in c.titles.collect()}
    documents = jobs.title_documents(spark, folder).collect()
    assert len(documents) == len(titles)
    for d in documents:
        title = titles[d.tconst]
        assert d[:5] == (title.tconst, title.title_type, title.primary_title, title.start_year, title.genres)
        assert d[5:7] == ratings.get(d.tconst, [(None, None)])[0]
        assert d[7:10] == episodes.get(d.tconst, [(None, None, None)])[0]
        directors = (crew.get(d.tconst, [(None,)])[0][0]) or []
        assert [tuple(x) for x in d.directors] == [(n, names.get(n)) for n in directors]
        expected = in_order((o, n, names.get(n), k, p) for o, n, k, p in credits.get(d.tconst, []))
        assert [tuple(x) for x in d.credits] == expected
        assert [tuple(x) for x in d.aliases] == in_order(aliases.get(d.tconst, []))


def test_stored_keys_answer_searches(spark, folder, tmp_path):
    keys = str(tmp_path / "keys")
    jobs.title_search_keys(spark, folder, keys_path=keys)
    for phrase in ("kafé", "gal"):
        stored = jobs.title_search(spark, folder, phrase=phrase, keys_path=keys).collect()
        assert sorted(stored) == sorted(jobs.title_search(spark, folder, phrase=phrase).collect())


def test_published_catalog_needs_no_second_cleaning(spark, folder, tmp_path):
    root = str(tmp_path / "catalog")
    first = {r.table_name: r for r in jobs.publish_catalog(spark, folder, table_path=root).collect()}
    release = current_release(spark, root)
    removed = spark.read.parquet(f"{release}/quarantine").collect()
    assert len(removed) >= sum(r.orphan_rows + r.removed_elements for r in first.values()) > 0
    assert all(r.missing_id is None or r.missing_id in r.removed for r in removed)
    published = jobs.cat.Catalog(**{n: spark.read.parquet(f"{release}/{r.table}") for n, r in jobs.publishing.REFERENCES.items()})
    for row in jobs.publishing.publish_catalog(spark, published, root).collect():
        assert (row.rows_in, row.repeated_rows, row.orphan_rows, row.removed_elements) == (first[row.table_name].rows_out, 0, 0, 0)


def test_readers_see_whole_releases(spark, tmp_path):
    root, table = str(tmp_path / "tables"), spark.range(3)
    assert current_release(spark, root) is None
    first = publish(spark, root, {"a": table, "b": table})
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):  # stops after the first table
        publish(spark, root, {"a": table, "b": table.select(F.expr("id div 0").alias("id"))})
    assert current_release(spark, root) == first
    third = publish(spark, root, {"a": spark.read.parquet(f"{first}/a"), "b": table})
    assert current_release(spark, root) == third != first


def test_history_takes_deliveries_in_any_order(spark, folder, tmp_path):
    """Late updates split and join intervals; the history is that of the whole feed."""
    feed = jobs.feed(spark, folder)
    whole = sorted(jobs.rating_history(spark, folder).collect(), key=str)
    root, parts = str(tmp_path / "history"), [feed.where(f"pmod(hash(update_id), 3) = {i}") for i in (2, 0, 1)]
    for part in (*parts, parts[1]):
        found = apply_to_history(spark, root, part)
    assert sorted(found.collect(), key=str) == whole
    release = current_release(spark, root)
    apply_to_history(spark, root, feed)
    assert current_release(spark, root) == release  # nothing new, nothing written


def test_history_of_equal_and_corrected_states(spark, tmp_path):
    """Made-up updates: a late equal one changes nothing, another splits an interval, a correction joins it again."""
    columns = "update_id long, tconst string, average_rating float, num_votes int, updated_at timestamp, received_at timestamp"

    def deliver(*rows):
        feed = spark.createDataFrame([(i, "tt1", 5.0, v, at, got) for i, v, at, got in rows], "i long, t string, r double, v int, a string, g string")
        feed = feed.selectExpr("i", "t", "float(r)", "v", "timestamp(a)", "timestamp(g)").toDF(*[c.split()[0] for c in columns.split(", ")])
        found = apply_to_history(spark, str(tmp_path / "history"), feed).orderBy("valid_from").collect()
        return [(r.valid_from.day, r.valid_to and r.valid_to.day, r.num_votes) for r in found]

    assert deliver((1, 10, "2026-01-01", "2026-01-01"), (2, 10, "2026-01-05", "2026-01-05"), (3, None, "2026-01-09", "2026-01-09")) == [
        (1, 9, 10),
        (9, None, None),
    ]
    assert deliver((4, 10, "2026-01-03", "2026-01-10")) == [(1, 9, 10), (9, None, None)]
    assert deliver((5, 12, "2026-01-04", "2026-01-10")) == [(1, 4, 10), (4, 5, 12), (5, 9, 10), (9, None, None)]
    assert deliver((6, 10, "2026-01-04", "2026-01-11")) == [(1, 9, 10), (9, None, None)]


def test_refreshing_twice_changes_nothing(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    before = jobs.catalog(spark, root)
    titles, ratings = str(tmp_path / "titles"), str(tmp_path / "ratings")
    for _ in range(2):
        new_titles = jobs.upsert_title_dump(spark, root, table_path=titles)
        new_ratings = jobs.merge_rating_updates(spark, root, table_path=ratings)
    after = before.replace(titles=new_titles.drop("source"), ratings=new_ratings.drop("updated_at"))
    once = jobs.refresh_report(spark, root, out=str(tmp_path / "once"), as_of_year=2026).collect()
    assert len(once) == 20 and any(r.added for r in once)
    assert all(r.rows_before + r.added - r.removed == r.rows_after for r in once)
    same = jobs.refresh.refresh_report(spark, after, after, str(tmp_path / "same"), as_of_year=2026).collect()
    assert [(r.rows_after, r.added, r.removed) for r in same] == [(r.rows_after, 0, 0) for r in once]
    assert len(list((tmp_path / "same").glob("task.*.tsv"))) == 20
    table = spark.createDataFrame([(1, None), (1, None), (2, 0.5)], "a int, b double")
    other = spark.createDataFrame([(1, None), (3, None), (2, 0.5 + 1e-12)], "a int, b double")
    assert tuple(jobs.refresh.changed_rows(table, other).first()) == (3, 3, 1, 1)
