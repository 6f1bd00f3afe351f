"""Pack documents into training sequences without splitting any document that fits in one."""

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import lengths_to_offsets
from tillstar.llm.bin_completion import pack_sizes
from tillstar.llm.tokenization import tokenize_documents
from tillstar.scratch import materialize

SEQUENCE_LENGTH = 2048

_SORT_COLUMNS = ("length", "doc_id", "piece", "offset")


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_LENGTH, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into pieces of token ids and assign each a sequence and an offset."""
    return pack_pieces(tokenize_documents(docs, capacity, tokenizer_file), capacity)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_size: int = 16_384,
    effort: int = 40,
) -> DataFrame:
    """Bin-pack ``pieces``, adding a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Each piece needs a ``doc_id``, a ``piece`` number and a ``length`` from 1 to ``capacity``; other
    columns are never sent to Python workers. Pieces are hash-partitioned into groups of about
    ``group_size`` that follow the corpus's length distribution, and a task packs each group by bin
    completion with the given search ``effort``. Duplicate rows are all packed, ties are broken by
    id, and empty input produces no sequences.
    """
    # The offset column temporarily holds a unique row id until the real offset is assigned.
    with_row_id_df = pieces.drop("sequence_id").withColumn(
        "offset", F.monotonically_increasing_id()
    )
    materialized_df = materialize(with_row_id_df)
    num_groups = max(math.ceil(materialized_df.count() / group_size), 1)

    def pack_group(table: pa.Table) -> pa.Table:
        bins = pack_sizes(_lengths(table, capacity), capacity, effort)
        sizes = np.fromiter(chain.from_iterable(bins), np.int64)
        bin_ids = np.repeat(np.arange(len(bins)), [len(items) for items in bins])
        offsets = (
            lengths_to_offsets(sizes)[:-1]
            - lengths_to_offsets([sum(items) for items in bins])[bin_ids]
        )
        length_order = np.argsort(sizes, kind="stable")
        return pa.table(
            {
                "number": table.sort_by(
                    [(name, "ascending") for name in _SORT_COLUMNS]
                )["offset"],
                "sequence_id": bin_ids[length_order] * num_groups
                + table["group"][0].as_py(),
                "offset": offsets[length_order],
            }
        )

    assignments_df = (
        materialized_df.select(
            *_SORT_COLUMNS,
            F.expr(f"int(pmod(xxhash64(offset), {num_groups})) AS group"),
        )
        .repartitionById(num_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    payload_df = materialized_df.selectExpr(
        "offset AS number", "struct(* EXCEPT (offset)) AS row"
    )
    return payload_df.join(assignments_df, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped_df.select(
        "sequence_id", concatenated_ids.alias("ids"), F.expr("pieces.offset AS offsets")
    )


def _lengths(table: pa.Table, capacity: int) -> list[int]:
    lengths = table["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    return lengths.tolist()
