"""Term mentions in adverts: token boundaries, case, levels and ranks."""

from datetime import datetime

from martkit.operators.adverts import mention_ranking

T = datetime(2024, 3, 1)
TERMS = [(1, "SQL", "tool", ["sql"]), (2, "Java", "tool", ["java"]), (3, "PostgreSQL", "tool", ["postgresql", "postgres"]),
         (4, "streaming", "skill", ["streaming", "stream processing"]), (5, "CI/CD", "skill", ["ci/cd"])]
# Advert bodies made up for the test.
ADVERTS = [
    (1, "Junior", "We use SQL/BI and Java daily."),
    (2, "junior ", "javascript only, pythonic code, postgres_fdw extension"),
    (3, None, "Stream Processing with Kafka; CI/CD pipelines; (postgres)"),
    (4, "Senior", "Знание SQL, sql и PostgreSQL"),
    (5, "Senior", "Streaming, streaming everywhere"),
    (6, "Middle", "sqlite is not sql? yes it is: sql."),
]


def test_ranking(spark):
    adverts = spark.createDataFrame(
        [(a, "b", lvl, T, "t", body) for a, lvl, body in ADVERTS],
        "advert_id long, board string, level string, posted_at timestamp_ntz, title string, body string",
    )
    terms = spark.createDataFrame(TERMS, "term_id long, term string, kind string, aliases array<string>")
    got = {(r["level"], r["term"]): (r["adverts"], r["mention_rank"]) for r in mention_ranking(adverts, terms).collect()}
    assert got == {
        ("junior", "SQL"): (1, 1), ("junior", "Java"): (1, 1),
        ("unknown", "streaming"): (1, 1), ("unknown", "CI/CD"): (1, 1), ("unknown", "PostgreSQL"): (1, 1),
        ("senior", "SQL"): (1, 1), ("senior", "PostgreSQL"): (1, 1), ("senior", "streaming"): (1, 1),
        ("middle", "SQL"): (1, 1),
    }


def test_long_term_list(spark):
    # Terms and adverts made up for the test.
    adverts = spark.createDataFrame([(k, "Senior", f"we use tool{k} and C++ (tool{k})") for k in range(2500)], "advert_id long, level string, body string")
    terms = spark.createDataFrame([(f"T{k}", [f"tool{k}"]) for k in range(2500)] + [("C++", ["c++"]), ("plus", ["++"])], "term string, aliases array<string>")
    got = {r["term"]: (r["adverts"], r["mention_rank"]) for r in mention_ranking(adverts, terms).collect()}
    assert got == {f"T{k}": (1, 2) for k in range(2500)} | {"C++": (2500, 1)}
