"""Learned record linkage between film pages and catalog rows, without using the title id.

Pages whose title id is in the catalog provide labelled matching and non-matching pairs. A logistic
regression trained on these scores the candidate pairs of the remaining pages.

Candidates come from equi-joins on blocking keys: combinations of title, year, runtime, budget and
company. Rows that match a page on exactly the same fields are equally good candidates, so each
block is reduced to one representative row, and the block size is a model feature. A title shared
by many films therefore costs one comparison, and the more specific blocking keys distinguish
those films.
"""

from itertools import combinations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.entries import extract_first_entry_name
from reelmill.functions.json_values import value_text
from reelmill.functions.patterns import replace_all
from reelmill.functions.titles import normalised_title
from reelmill.models import is_held_out
from reelmill.operators.dedup import deduplicate_keep_first
from reelmill.operators.fuzzy import edit_distance_join
from reelmill.operators.records import get_first_present
from reelmill.operators.skew import join_many_to_one
from reelmill.plans.catalog.cleaning import (
    clean_catalog_rows,
    read_repartitioned_catalog,
)
from reelmill.plans.wiki.cleaning import with_typed_columns
from reelmill.plans.wiki.records import read_film_records
from reelmill.runtime import (
    checkpoint_dataframe,
    checkpoint_with_metrics,
    run_concurrently,
    staged,
)

MIN_LINK_CONFIDENCE = 0.5

_MATCH_FIELDS = ("year", "runtime", "budget", "company")
_TITLE_BLOCKING_KEYS = [
    ("name", *fields)
    for size in range(len(_MATCH_FIELDS) + 1)
    for fields in combinations(_MATCH_FIELDS, size)
]
_NON_TITLE_BLOCKING_KEYS = [
    fields for size in (3, 4) for fields in combinations(_MATCH_FIELDS, size)
]


def learn_record_links(spark: SparkSession, source: str) -> DataFrame:
    """Predict the catalog row, if any, for each film page whose title id is not in the catalog or is held out."""
    return predict_links(
        read_film_records(spark, source),
        clean_catalog_rows(read_repartitioned_catalog(spark, source)),
    )


def predict_links(
    films: DataFrame, catalog: DataFrame, min_confidence: float = MIN_LINK_CONFIDENCE
) -> DataFrame:
    """Return `record_no`, `held_out`, and the `line_no` with the highest `confidence` of at least `min_confidence`."""
    pages, catalog_rows = run_concurrently(
        films.sparkSession,
        lambda: staged(_extract_page_fields(films)),
        lambda: staged(_extract_catalog_fields(catalog)),
    )
    known_ids = catalog_rows.selectExpr("imdb_id", "true AS labelled").distinct()
    pages = join_many_to_one(
        pages, known_ids, "imdb_id", "record_no", "left"
    ).withColumns(
        {
            "held_out": F.isnotnull("labelled") & is_held_out("record_no"),
            "trains": F.isnotnull("labelled") & ~is_held_out("record_no"),
        }
    )
    candidates = checkpoint_dataframe(_generate_candidate_pairs(pages, catalog_rows))
    pairs = join_many_to_one(
        candidates,
        catalog_rows.selectExpr("line_no", "struct(*) AS row"),
        "line_no",
        "record_no",
    )
    pairs = pairs.join(
        pages.selectExpr("record_no", "trains", "struct(*) AS page"), "record_no"
    )
    pairs, label_counts = checkpoint_with_metrics(
        pairs.selectExpr(
            "record_no",
            "line_no",
            "trains",
            "int(page.imdb_id <=> row.imdb_id) AS label",
            _build_features_expr(),
        ),
        true=F.expr("count_if(trains AND label = 1)"),
        false=F.expr("count_if(trains AND label = 0)"),
    )

    # Training needs examples of both classes; otherwise fall back to title similarity.
    confidence = (
        _fit_confidence(pairs.filter("trains"))
        if label_counts["true"] and label_counts["false"]
        else "evidence[0]"
    )
    scored_pairs = pairs.filter("NOT trains").selectExpr(
        "record_no", "line_no", f"{confidence} AS confidence"
    )
    confident_pairs = scored_pairs.filter(f"confidence >= {min_confidence}")
    best_matches = deduplicate_keep_first(
        confident_pairs, ["record_no"], [F.desc("confidence"), "line_no"]
    )
    return (
        pages.filter("NOT trains")
        .select("record_no", "held_out")
        .join(best_matches, "record_no", "left")
    )


def _fit_confidence(training_pairs: DataFrame) -> str:
    """Fit a logistic regression and return its match probability as a SQL expression over `evidence`."""
    training_pairs = training_pairs.withColumn(
        "features", array_to_vector(F.col("evidence"))
    )
    model = LogisticRegression(regParam=0.003, maxIter=20).fit(training_pairs)
    terms = (
        f"{float(weight)!r}D * evidence[{index}]"
        for index, weight in enumerate(model.coefficients)
    )
    return f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))"


def _extract_page_fields(films: DataFrame) -> DataFrame:
    """Extract and normalise the comparison fields of each film page."""
    typed_columns = [
        "title",
        "release_date",
        "running_time",
        "budget",
        "box_office",
        "production_companies",
        "languages",
    ]
    title = F.trim("title")
    without_subtitle = replace_all(title, r":[^:]*\z")
    page_year = value_text(get_first_present("year")).try_cast("int")
    derived_columns = {
        "names": _names(title, without_subtitle),
        "year": F.coalesce(F.year("release_date"), page_year),
    }
    pages = with_typed_columns(films, typed_columns).withColumns(derived_columns)
    return pages.selectExpr(
        "record_no",
        "imdb_id",
        "names",
        "year",
        "release_date",
        "nullif(running_time, 0) AS runtime",
        "budget",
        "box_office AS revenue",
        "lower(trim(get(production_companies, 0))) AS company",
        "lower(trim(get(languages, 0))) AS language",
    )


def _extract_catalog_fields(catalog: DataFrame) -> DataFrame:
    """Extract the comparison fields of each catalog row. A runtime, budget or revenue of 0 becomes null."""
    derived_columns = {
        "names": _names("title", "original_title"),
        "company": F.lower(F.trim(extract_first_entry_name("production_companies"))),
        "language": F.lower(F.trim(extract_first_entry_name("spoken_languages"))),
    }
    return catalog.withColumns(derived_columns).selectExpr(
        "line_no",
        "imdb_id",
        "names",
        "year(release_date) AS year",
        "release_date",
        *(
            f"double(nullif({field}, 0)) AS {field}"
            for field in ("runtime", "budget", "revenue")
        ),
        "company",
        "language",
    )


def _names(*titles: Column | str) -> Column:
    return F.array_distinct(F.array_compact(F.array(*map(normalised_title, titles))))


def _generate_candidate_pairs(pages: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Return candidate (`record_no`, `line_no`) pairs, with the size of their smallest shared block as `rivals`."""
    page_names = pages.selectExpr(
        "record_no", *_MATCH_FIELDS, "explode(names) AS probe"
    )
    catalog_names = catalog_rows.selectExpr(
        "line_no", *_MATCH_FIELDS, "explode(names) AS name"
    )
    probes = page_names.select("probe").distinct()
    texts = catalog_names.selectExpr("name AS text").distinct()
    fuzzy_matches = edit_distance_join(probes, texts, max_edits=1)
    page_names = join_many_to_one(
        page_names,
        fuzzy_matches.selectExpr("probe", "text AS name"),
        "probe",
        "record_no",
    )

    page_keys = _build_blocking_keys(
        page_names, "record_no", _TITLE_BLOCKING_KEYS
    ).union(_build_blocking_keys(pages, "record_no", _NON_TITLE_BLOCKING_KEYS))
    page_keys = checkpoint_dataframe(page_keys)
    catalog_keys = _build_blocking_keys(
        catalog_names, "line_no", _TITLE_BLOCKING_KEYS
    ).union(_build_blocking_keys(catalog_rows, "line_no", _NON_TITLE_BLOCKING_KEYS))
    block_representatives = catalog_keys.groupBy("key").agg(
        F.expr("min(line_no) AS line_no"), F.expr("count(1) AS rivals")
    )
    candidates = join_many_to_one(
        page_keys, block_representatives.hint("merge"), "key", "record_no"
    )
    return candidates.groupBy("record_no", "line_no").agg(
        F.expr("min(rivals) AS rivals")
    )


def _build_blocking_keys(
    df: DataFrame, id_column: str, keys: list[tuple[str, ...]]
) -> DataFrame:
    """Return one hashed `key` per row for each blocking key whose fields are all non-null."""
    hashes = (
        f"IF({' AND '.join(f'{field} IS NOT NULL' for field in key)}, xxhash64({index}, {', '.join(key)}), NULL)"
        for index, key in enumerate(keys)
    )
    return df.selectExpr(
        id_column, f"explode(array({', '.join(hashes)})) AS key"
    ).filter("key IS NOT NULL")


def _build_features_expr() -> str:
    """Build the SQL feature array for a `page` and a catalog `row`. The first feature is title similarity."""
    similarity = "1 - levenshtein(a, b) / greatest(length(a), length(b))"
    max_title_similarity = f"array_max(flatten(transform(page.names, a -> transform(row.names, b -> {similarity}))))"
    comparisons = [
        "arrays_overlap(page.names, row.names)",
        "abs(bigint(page.year) - row.year) <= 1",
        "abs(page.runtime - row.runtime) <= 5",
        *(
            f"abs(ln(page.{field}) - ln(row.{field})) < 0.15"
            for field in ("budget", "revenue")
        ),
        *(
            f"page.{field} = row.{field}"
            for field in ("year", "release_date", "runtime", "company", "language")
        ),
    ]
    # A null on either side sets both indicators to 0, so it counts neither for nor against the pair.
    indicators = (
        f"double(({comparison}) IS {outcome})"
        for comparison in comparisons
        for outcome in ("TRUE", "FALSE")
    )
    missing_title = "double(size(page.names) = 0 OR size(row.names) = 0)"
    return f"array(coalesce({max_title_similarity}, 0), {missing_title}, ln(rivals), {', '.join(indicators)}) AS evidence"
