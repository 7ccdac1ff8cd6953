"""Small test corpora and helpers. All texts in this module are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉTÉ été\xa0Été 😀 İ",
    "a\x00b c d\x85e",
]


def generate_text(seed, num_words, vocabulary=5000):
    """Generate seeded random text with twelve words per line."""
    rng = random.Random(seed)
    words = [number_to_word(rng.randrange(vocabulary)) for _ in range(num_words)]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def number_to_word(number):
    return "".join(
        string.ascii_lowercase[number // 26**place % 26] for place in range(5)
    )


def create_documents_df(spark, rows, num_partitions=3):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def read_sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
