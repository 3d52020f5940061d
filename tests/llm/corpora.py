"""Helpers for building small synthetic test corpora."""

from random import Random

from pyspark.sql import DataFrame

from tests.support import make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """document size cell before_cell place row times mix_key key tokens score label draw
version digest node kind kinds at words offset shard slot threshold lang_pred""".split()


def random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 7))) for _ in range(num_words)
    )


def documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame from tuples or plain texts, using each text's index as its ID."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in missing_columns))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
