"""Pack tokenized documents into fixed-length training sequences.

Each document is split into full-length pieces and a shorter remainder. Spark builds a histogram of remainder sizes,
and a least-squares plan (:mod:`playmart.llm.packing_plan`) determines which sizes share a sequence. Each remainder is
assigned a slot by its rank among remainders of the same size. Only the histogram and the plan are held on the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    get_range_indices,
    pack,
    rebatch,
)
from playmart.llm.frames import settle, sanitize_text
from playmart.llm.packing_plan import PackingStrategy, plan_packing
from playmart.llm.tokenization import ID_TYPE, Encoder, Vocabulary
from playmart.operators.identity import with_unique_ids
from playmart.operators.literals import create_literal_df
from playmart.operators.ordered import with_running_aggregate

_BATCH_BYTES = 6 << 20
_REMAINDERS_PER_SLICE = 1 << 14
_MIN_SLICES = 64

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
    }
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    seq_len: int = 1024,
    eos_id: int = 0,
    max_depth: int = 3,
    n_bins: int = 256,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, split the ids into pieces and assign each piece to a sequence.

    Each row is a separate document, even if its ``doc_id`` is null or duplicated. Null or empty text produces only
    the EOS token, and long texts are not truncated. Remainders of equal size are assigned in an arbitrary order that
    is stable across task retries. Empty input gives empty output, and other columns are ignored.

    Args:
        seq_len: Maximum number of tokens per sequence.
        max_depth: Maximum number of pieces per packing strategy considered by the least-squares solver.
        n_bins: Number of size bins that lengths are rounded up to. Rounding wastes fewer than ``seq_len / n_bins``
            tokens per remainder.

    Returns:
        One row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens``
        tokens, its token ``ids`` as little-endian unsigned 32-bit integers, its ``sequence_id``, and its ``offset``
        in that sequence. Pieces are contiguous within a sequence, but sequence ids are not consecutive.
    """
    bin_width = math.ceil(seq_len / n_bins)
    capacity = seq_len // bin_width
    pieces = settle(
        with_unique_ids(_tokenize_and_split(docs, vocabulary, seq_len, eos_id), "piece")
    )
    binned = pieces.withColumn(
        "size", F.expr(f"(length + {bin_width - 1}) div {bin_width}")
    )
    is_remainder = F.col("length") <= (capacity - 1) * bin_width
    remainders = binned.where(is_remainder)

    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in remainders.groupBy("size").count().collect():
        histogram[size] = count
    plan = plan_packing(histogram, max_depth)

    # Rank remainders in hash slices to handle skew, because most of them may have the same size.
    slice_id = F.pmod(
        F.xxhash64("piece"),
        F.lit(max(_MIN_SLICES, int(histogram.max()) // _REMAINDERS_PER_SLICE)),
    )
    ranked = with_running_aggregate(
        remainders,
        "rank",
        F.sum,
        F.expr("1L"),
        order=["piece"],
        slices=slice_id,
        keys=["size"],
    )
    assigned = ranked.join(
        F.broadcast(_build_slots(docs.sparkSession, plan)), "size"
    ).where("rank BETWEEN first AND last")
    assigned = assigned.withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first) div per_sequence")
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("piece")
    )
    packed = assigned.select(
        *_PIECES_SCHEMA.names,
        "sequence_id",
        (end_offset - F.col("length")).alias("offset"),
    )
    standalone = binned.where(~is_remainder).selectExpr(
        *_PIECES_SCHEMA.names, f"piece + {plan.total()} AS sequence_id", "0L AS offset"
    )
    return packed.unionByName(standalone)


def assemble_sequences(
    pieces: DataFrame, seq_len: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` padded to ``seq_len`` and its ordered ``piece_lengths``."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, length, ids))) AS parts")
    )
    concatenated = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        concatenated,
        seq_len * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return grouped.select(
        "sequence_id", padded.alias("ids"), F.col("parts.length").alias("piece_lengths")
    )


def _tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, seq_len: int, eos_id: int
) -> DataFrame:
    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in rebatch(batches, "text", _BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            n_tokens = np.diff(offsets) + 1
            n_pieces = (n_tokens + seq_len - 1) // seq_len
            rows = get_range_indices(n_pieces)
            starts = expand_ranges(0, n_pieces) * seq_len
            lengths = np.minimum(n_tokens[rows] - starts, seq_len)
            id_bytes = pack(
                np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(lengths)
            )
            yield pa.record_batch(
                [batch["doc_id"].take(rows), starts, lengths, id_bytes, n_tokens[rows]],
                schema=_PIECES_SCHEMA,
            )

    return docs.select(F.col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        tokenize_partition, from_arrow_schema(_PIECES_SCHEMA)
    )


def _build_slots(spark: SparkSession, plan: Counter[PackingStrategy]) -> DataFrame:
    """Build a lookup table of rank ranges per strategy and size. The number of sizes bounds its row count."""
    rows, assigned, first_sequence = [], Counter(), 0
    for strategy, n_sequences in plan.items():
        for size, per_sequence in Counter(strategy).items():
            rows.append(
                (
                    size,
                    assigned[size] + 1,
                    assigned[size] + n_sequences * per_sequence,
                    per_sequence,
                    first_sequence,
                )
            )
            assigned[size] += n_sequences * per_sequence
        first_sequence += n_sequences
    return create_literal_df(
        spark,
        rows,
        "size long, first long, last long, per_sequence long, first_sequence long",
    )
