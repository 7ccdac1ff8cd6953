"""Compute digests of formatted conversations to verify that formatting is lossless and loss masks are correct."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlsift.llm.chat_templates import CHATML, parse_chatml

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, rewritten boolean"
_PARSED_PART_SCHEMA = "n_turns long, turns binary, loss_chars long, loss binary, formatted_chars long, rewritten boolean"
ROWS_PER_BATCH = 4096


def audit_chatml(examples: DataFrame) -> DataFrame:
    """Return counts and digests of the turns and loss span text of ChatML examples, per ``conv_id``.

    ``turns_sha256`` hashes each turn's role and text, both followed by a line feed. ``loss_sha256`` hashes the
    concatenated text of the loss spans. Both use unescaped text. Parts are parsed and unescaped before any shuffle.
    Hashing is sequential, so the bytes of a multipart conversation are streamed through one task for that step only.
    """
    schema = StructType(
        [examples.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    ).toNullable()
    parsed_schema = StructType(
        [
            *examples.select("conv_id", "part").schema,
            *StructType.fromDDL(_PARSED_PART_SCHEMA),
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    arrow_parsed_schema = to_arrow_schema(parsed_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed_parts = [
                _parse_part(part.as_py()) for part in batch.to_struct_array()
            ]
            yield pa.RecordBatch.from_pylist(parsed_parts, arrow_parsed_schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        digests = (
            {"conv_id": key} | _digest_parts(group)
            for key, group in groupby(parts, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), arrow_schema)
            for rows in batched(digests, ROWS_PER_BATCH)
        )

    examples = examples.drop("turns")
    single_part_digests = examples.where("n_parts = 1").mapInArrow(
        lambda batches: compute_digests(parse_batches(batches)), schema
    )
    multipart = examples.where("n_parts > 1").mapInArrow(parse_batches, parsed_schema)
    return single_part_digests.union(
        multipart.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(compute_digests, schema)
    )


def _parse_part(part: dict) -> dict:
    formatted = part["formatted"]
    turns = parse_chatml(formatted)
    loss_text = "".join(
        CHATML.unescape(formatted[span["start"] : span["end"]])
        for span in part["loss_spans"]
    )
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "n_turns": len(turns),
        "turns": "".join(f"{role}\n{text}\n" for role, text in turns).encode(),
        "loss_chars": len(loss_text),
        "loss": loss_text.encode(),
        "formatted_chars": len(formatted),
        "rewritten": part["rewritten_at"] is not None,
    }


def _digest_parts(parts: Iterable[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    rewritten = False
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(part["turns"])
        loss_hash.update(part["loss"])
        counts = {name: count + part[name] for name, count in counts.items()}
        rewritten |= part["rewritten"]
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        "rewritten": rewritten,
    }
