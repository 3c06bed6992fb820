"""Token shard file format: Arrow IPC files of fixed-length sequences.

Documents are packed contiguously and may span sequences. Each row of a shard has:

- `input_ids`, a fixed-size list of token IDs;
- `attention_mask`, false only for the padding in the shard's last sequence;
- `end_mask`, true at each end-of-document token, whose ID may also occur as an ordinary token;
- `doc_ids`, the IDs of the documents that end in this sequence.

All batches except the last have the same row count and are uncompressed, so any sequence can be
located in constant time and read directly from a memory map.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

TOKENS_PER_BATCH = 1 << 19


class TokenRun(NamedTuple):
    """A contiguous slice of the token stream, with the IDs of the documents that end in it."""

    ids: np.ndarray
    is_end: np.ndarray
    doc_ids: pa.Array

    def followed_by(self, other: "TokenRun") -> "TokenRun":
        return TokenRun(
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.is_end, other.is_end]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
        )

    def split(self, index: int) -> tuple["TokenRun", "TokenRun"]:
        doc_offset = np.count_nonzero(self.is_end[:index])
        return (
            TokenRun(self.ids[:index], self.is_end[:index], self.doc_ids[:doc_offset]),
            TokenRun(self.ids[index:], self.is_end[index:], self.doc_ids[doc_offset:]),
        )


class TokenSequence(NamedTuple):
    """One row of a shard. All fields are zero-copy views of the file's buffers."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    end_mask: pa.BooleanArray
    doc_ids: pa.Int64Array


def shard_schema(id_type: pa.DataType, sequence_length: int) -> pa.Schema:
    mask_type = pa.list_(pa.bool_(), sequence_length)
    field_types = [
        pa.list_(id_type, sequence_length),
        mask_type,
        mask_type,
        pa.list_(pa.int64()),
    ]
    return pa.schema(zip(TokenSequence._fields, field_types, strict=True))


def write_shard(
    sink: pa.NativeFile,
    runs: Iterable[TokenRun],
    id_type: pa.DataType,
    sequence_length: int,
) -> tuple[int, int]:
    """Write the runs as fixed-length sequences and return the document and token counts."""
    batch_tokens = sequence_length * max(1, TOKENS_PER_BATCH // sequence_length)
    n_documents = n_tokens = 0
    pending = None
    with pa.ipc.new_file(sink, shard_schema(id_type, sequence_length)) as writer:
        for run in runs:
            n_documents, n_tokens = n_documents + len(run.doc_ids), n_tokens + len(
                run.ids
            )
            pending = run if pending is None else pending.followed_by(run)
            while len(pending.ids) > batch_tokens:
                full_batch, pending = pending.split(batch_tokens)
                writer.write_batch(_as_sequences(full_batch, sequence_length))
        if pending is not None:
            writer.write_batch(_as_sequences(pending, sequence_length))
    return n_documents, n_tokens


def _as_sequences(run: TokenRun, length: int) -> pa.RecordBatch:
    padding = (0, -len(run.ids) % length)
    padded = [
        np.pad(array, padding)
        for array in (run.ids, np.ones_like(run.is_end), run.is_end)
    ]
    offsets = np.cumsum(
        np.count_nonzero(padded[-1].reshape(-1, length), axis=1), dtype=np.int32
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(pa.array(array), length) for array in padded
    ]
    doc_ids = pa.ListArray.from_arrays(np.pad(offsets, (1, 0)), run.doc_ids)
    return pa.record_batch([*columns, doc_ids], names=TokenSequence._fields)


class TokenShard:
    """Random-access reader for a shard's sequences. Zero-copy with `pa.memory_map(path)`."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._file = pa.ipc.open_file(source)
        n_full_batches = self._file.num_record_batches - 1
        self._batch_rows = len(self._file.get_batch(0))
        self._rows = n_full_batches * self._batch_rows + len(
            self._file.get_batch(n_full_batches)
        )

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> TokenSequence:
        batch_index, row = divmod(range(self._rows)[index], self._batch_rows)
        ids, *rest = [
            column[row].values for column in self._file.get_batch(batch_index).columns
        ]
        return TokenSequence(ids.to_numpy(), *rest)

    def documents(self) -> Iterator[tuple[pa.Array, pa.LargeListArray]]:
        """Yield batches of (doc_ids, token IDs) in order, including end-of-document tokens."""
        pending: list[np.ndarray] = []
        for batch_index in range(self._file.num_record_batches):
            batch = self._file.get_batch(batch_index)
            n_pending_tokens = sum(map(len, pending))
            pending.append(batch["input_ids"].flatten().to_numpy())
            is_end = batch["end_mask"].flatten().to_numpy(zero_copy_only=False)
            ends = n_pending_tokens + 1 + np.flatnonzero(is_end)
            if len(ends):
                ids = np.concatenate(pending)
                doc_tokens = pa.LargeListArray.from_arrays(
                    np.pad(ends, (1, 0)), ids[: ends[-1]]
                )
                yield batch["doc_ids"].flatten(), doc_tokens
                pending = [ids[ends[-1] :]]
