"""Production settings shared by the built-in queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, lit, octet_length, struct, when

from tallyshed.llm.columns import text_or_empty
from tallyshed.llm.mixing import MixtureLevel

# URL filter rules as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def build_url_rules(spark: SparkSession) -> DataFrame:
    """Return `URL_RULES` as a DataFrame."""
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    return spark.tvf.inline(rules).toDF("verdict", "host", "path")


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def held_out(fold: int, of: int) -> Column:
    """Flag rows in the holdout fold, based on the CRC32 of `doc_id`. Null ids are not held out."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def build_mixture_tree() -> list[MixtureLevel]:
    """Build the mixture levels: domain, language and source. Sources are weighted equally.

    Documents have no domain column, so the domain is derived from text length.
    """
    size = octet_length(text_or_empty())
    domain = (
        when(size < 1_000, "snippet")
        .when(size < 10_000, "article")
        .otherwise("long_form")
    )
    return [
        MixtureLevel(domain, {"snippet": 0.1, "article": 0.6, "long_form": 0.3}),
        MixtureLevel(
            "lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.14}, otherwise=0.02
        ),
        MixtureLevel("source"),
    ]
