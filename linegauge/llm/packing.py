"""Pack documents into training sequences using single-pass, bounded-space best-fit bin packing.

Each partition keeps a fixed number of open bins. A piece goes into the fullest bin that can hold
it. If none can, the fullest bin is emitted and replaced with a new one. Bins that are still open
at the end are repacked with those of other partitions, and only these are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, chain
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from linegauge.llm.corpus import iter_blocks, repartition_if_small, store
from linegauge.llm.tokens import BLOCK_BYTES, Encoder, broadcast_encoder

ID_BYTES = 4

_PIECE_TYPE = pa.struct(
    (name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "offset")
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "open": pa.bool_(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)

_PARTITIONS_PER_MERGE = 4
_SEQUENCES_PER_BATCH = 256
# A sequence id has a counter in these low bits and the partition id above. The top counter bit flags merged sequences.
_COUNT_BITS = 33


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class BestFitPacker:
    """Best-fit bin packer that keeps at most `most_open` bins open."""

    def __init__(self, capacity: int, most_open: int):
        self._capacity = capacity
        self._most_open = most_open
        self._by_room: list[tuple[int, list[Piece]]] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Add each piece to its best-fit bin, yielding bins as they close."""
        for piece in pieces:
            best_index = bisect_left(self._by_room, piece.length, key=itemgetter(0))
            free_space, bin_pieces = (
                self._by_room.pop(best_index)
                if best_index < len(self._by_room)
                else (self._capacity, [])
            )
            bin_pieces.append(piece)
            insort(
                self._by_room,
                (free_space - piece.length, bin_pieces),
                key=itemgetter(0),
            )
            if free_space == piece.length or len(self._by_room) > self._most_open:
                yield self._by_room.pop(0)[1]

    def leftovers(self) -> Iterator[list[Piece]]:
        while self._by_room:
            yield self._by_room.pop(0)[1]


def _split_into_pieces(
    block: pa.RecordBatch, encoder: Encoder, capacity: int, end_id: int
) -> Iterator[Piece]:
    token_ids, offsets = encoder.encode(block["text"], end_id)
    for doc_id, doc_start, doc_end in zip(
        block["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist()
    ):
        for start in range(doc_start, doc_end, capacity):
            piece_tokens = token_ids[start : min(start + capacity, doc_end)]
            yield Piece(
                doc_id,
                start - doc_start,
                len(piece_tokens),
                doc_end - doc_start,
                piece_tokens.tobytes(),
            )


def _to_record_batches(
    bins: Iterable[tuple[list[Piece], bool]], first_id: int
) -> Iterator[pa.RecordBatch]:
    def build_row(sequence_id: int, bin_pieces: list[Piece], is_open: bool) -> dict:
        offsets = accumulate((piece.length for piece in bin_pieces), initial=0)
        pieces = [(*piece[:-1], offset) for piece, offset in zip(bin_pieces, offsets)]
        return dict(
            sequence_id=sequence_id,
            open=is_open,
            ids=b"".join(piece.ids for piece in bin_pieces),
            pieces=pieces,
        )

    for batch in batched(enumerate(bins, first_id), _SEQUENCES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            [build_row(sequence_id, *packed_bin) for sequence_id, packed_bin in batch],
            _SEQUENCE_SCHEMA,
        )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_documents` output into one row per piece, with its `sequence_id` and its slice of `ids`."""
    ids_sql = f"substring(ids, p.offset * {ID_BYTES} + 1, p.length * {ID_BYTES})"
    piece_sql = f"struct({', '.join(f'p.{name} AS {name}' for name in _PIECE_TYPE.names)}, {ids_sql} AS ids)"
    return sequences.selectExpr(
        "sequence_id", f"inline(transform(pieces, p -> {piece_sql}))"
    )


def pack_documents(
    documents: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    open_windows: int = 128,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack each document's token ids, followed by `end_id`, into sequences of at most `capacity` tokens.

    A document is split only if it exceeds `capacity`. Returns `sequence_id` (unique but not
    consecutive), `ids` (little-endian uint32, unpadded) and `pieces`, each with its `doc_id`, `start`
    and `length` in the document, the document's `doc_tokens`, and its `offset` in the sequence.

    All rows are packed, including those with null or duplicate ids. A null or empty text produces
    only `end_id`. Ties between equally full bins go to the one that reached that size first. Other
    columns are ignored, and empty input returns an empty DataFrame. Packing depends on the
    partitioning, so sequences are materialized before returning to keep them stable on executor loss.
    """
    if min(capacity, open_windows) < 1:
        raise ValueError("At least one window with room for one id is needed")
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_windows)
        pieces_by_block = (
            _split_into_pieces(block, encoder.value, capacity, end_id)
            for block in iter_blocks(batches, BLOCK_BYTES)
        )
        closed_bins = (
            (bin_pieces, False)
            for bin_pieces in packer.place(chain.from_iterable(pieces_by_block))
        )
        open_bins = ((bin_pieces, True) for bin_pieces in packer.leftovers())
        return _to_record_batches(
            chain(closed_bins, open_bins),
            TaskContext.get().partitionId() << _COUNT_BITS,
        )

    def merge_open_bins(remaining_pieces: pa.Table) -> pa.Table:
        longest_first = remaining_pieces.sort_by(
            [(name, "descending") for name in ("length", "sequence_id", "offset")]
        )
        packer = BestFitPacker(capacity, len(remaining_pieces))
        pieces = (
            Piece(**row) for row in longest_first.select(Piece._fields).to_pylist()
        )
        merged_bins = (
            (bin_pieces, False)
            for bin_pieces in chain(packer.place(pieces), packer.leftovers())
        )
        first_id = (2 * remaining_pieces["merge"][0].as_py() + 1) << (_COUNT_BITS - 1)
        return pa.Table.from_batches(_to_record_batches(merged_bins, first_id))

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts = repartition_if_small(documents).selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "make_valid_utf8(text) AS text"
    )
    packed = store(texts.mapInArrow(pack_partition, schema)).frame
    merge_key = expr(
        f"shiftright(sequence_id, {_COUNT_BITS}) DIV {_PARTITIONS_PER_MERGE}"
    )
    remaining_pieces = explode_pieces(packed.where("open")).withColumn(
        "merge", merge_key
    )
    return (
        packed.where("NOT open")
        .union(remaining_pieces.groupBy("merge").applyInArrow(merge_open_bins, schema))
        .drop("open")
    )
