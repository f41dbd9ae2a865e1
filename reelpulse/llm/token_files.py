"""Tokenised corpora as flat binary files that training jobs memory-map.

A corpus folder holds, for each part ``NNNNN``:

* ``NNNNN.tokens`` - token ids of its documents, end to end, as little-endian unsigned integers of 16 bits if the
  vocabulary fits them, else 32;
* ``NNNNN.offsets`` - where each document starts in that file, 64-bit little-endian counts of ids, plus the end;
* ``NNNNN.ids`` - the documents' ids as an Arrow file.

``index`` (Parquet) lists the parts with the bytes of an id (``width``) and the
number of the first id of each (the sum over all earlier parts), so any document is found without reading
the token files. Documents stand in ascending id order over all parts.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelpulse.llm.text_batches import LOWER, PieceCodes, flat_text, slices

WORDS_PER_TEXT = 512


def _store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path behind a folder name with or without a scheme."""
    return pafs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (pafs.LocalFileSystem(), uri)


class WordCodes(PieceCodes):
    """An encoder for vocabularies that drop white space, fold case and end every word with a marked token.

    A word of letters only gives one marked token, at its end, so many such
    words are encoded as one text and told apart afterwards; all other pieces
    are encoded one by one.
    """

    def __init__(self, tokenizer_file: str, end_of_word: str = "</w>"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__(self._encode)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(end_of_word)]] = True

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids and each text's offset in them. Case is folded early unless special tokens may stand in the texts."""
        return super().ids(data if b"<|" in data.tobytes() else LOWER[data], offsets)

    def _encode(self, pieces: list[bytes]) -> list:
        words = [p.strip(b" \t\n\v\f\r").decode() for p in pieces]
        plain = [i for i, w in enumerate(words) if w.isalpha() and w.lower().isalpha()]
        ids: list = [None] * len(words)
        groups = [plain[i : i + WORDS_PER_TEXT] for i in range(0, len(plain), WORDS_PER_TEXT)]
        texts = self.tokenizer.encode_batch_fast([" ".join(words[i] for i in g) for g in groups], add_special_tokens=False)
        for group, text in zip(groups, texts, strict=True):
            codes = text.ids
            cuts = (np.flatnonzero(self.ends[codes]) + 1).tolist()
            if len(cuts) == len(group):
                for i, a, b in zip(group, [0, *cuts], cuts, strict=False):
                    ids[i] = codes[a:b]
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, text in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False), strict=True):
            ids[i] = text.ids
        return ids


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> str:
    """Tokenise every whole text, append ``end_id`` to each, write the corpus folder and return its name.

    Null texts count as empty (only ``end_id``). Null ids come first; rows that
    repeat an id stand side by side in an order that their texts fix. ``folder`` must be
    new and visible to all executors. A repeated task writes the same files
    again under the same names, each moved into place when complete.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["id", "tie"]
    ordered = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select("id", "text")
    )
    schema = StructType([StructField(n, LongType()) for n in ("part", "documents", "tokens", "width")])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        codes, writer, documents, tokens = WordCodes(tokenizer_file), None, 0, 0
        width = 2 if max(end_id, len(codes.ends) - 1) < 1 << 16 else 4
        names = {kind: (f"{root}/.{attempt}.{kind}", f"{root}/{part:05d}.{kind}") for kind in ("tokens", "offsets", "ids")}
        with store.open_output_stream(names["tokens"][0]) as out, store.open_output_stream(names["offsets"][0]) as places:
            for batch in slices(batches):
                ids, at = codes.ids(*flat_text(batch.column(1)))
                out.write(np.insert(ids, at[1:], end_id).astype(f"<u{width}").tobytes())
                places.write((at[:-1] + np.arange(len(at) - 1) + tokens).astype("<i8").tobytes())
                documents, tokens = documents + len(at) - 1, tokens + len(ids) + len(at) - 1
                if writer is None:
                    sink = store.open_output_stream(names["ids"][0])
                    writer = pa.ipc.new_file(sink, pa.schema([("id", batch.column(0).type)]))
                writer.write_batch(pa.RecordBatch.from_arrays([batch.column(0)], ["id"]))
            places.write(np.array([tokens], "<i8").tobytes())
        if writer is not None:
            writer.close()
            sink.close()
            for temporary, final in names.values():
                store.move(temporary, final)
        else:
            store.delete_file(names["tokens"][0])
            store.delete_file(names["offsets"][0])
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (part, documents, tokens, width)], schema.names)

    written = sorted(r for r in ordered.mapInArrow(write, schema).collect() if r.documents)
    bases = accumulate((r.tokens for r in written), initial=0)
    rows = [(r.part, r.documents, r.tokens, r.width, base) for r, base in zip(written, bases)]
    index = spark.createDataFrame(rows, "part long, documents long, tokens long, width long, first_token long")
    index.coalesce(1).write.parquet(f"{folder}/index")
    return folder


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of a corpus folder: its id, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32`` (CRC-32 of its ids as 32-bit integers)."""
    index = spark.read.parquet(f"{folder}/index")
    first = index.select("part").first()
    if first is None:
        id_type = LongType()
    else:
        store, root = _store(folder)
        with store.open_input_file(f"{root}/{first.part:05d}.ids") as f:
            from pyspark.sql.pandas.types import from_arrow_type

            id_type = from_arrow_type(pa.ipc.open_file(f).schema.field(0).type)
    schema = StructType([StructField(id_col, id_type), *(StructField(n, LongType()) for n in ("start", "n_tokens", "ids_crc32"))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        local = isinstance(store, pafs.LocalFileSystem)
        opened = pa.memory_map if local else store.open_input_file
        for batch in batches:
            for part, width, base in zip(*(batch[c].to_pylist() for c in ("part", "width", "first_token")), strict=True):
                with opened(f"{root}/{part:05d}.tokens") as tokens, opened(f"{root}/{part:05d}.offsets") as places:
                    at = np.frombuffer(places.read(), "<i8")
                    done = 0
                    with opened(f"{root}/{part:05d}.ids") as f:
                        names = pa.ipc.open_file(f)
                        for i in range(names.num_record_batches):
                            ids = names.get_batch(i).column(0)
                            here = at[done : done + len(ids) + 1]
                            done += len(ids)
                            sums = []
                            for a, b in zip(here[:-1].tolist(), here[1:].tolist(), strict=True):
                                tokens.seek(width * a)
                                ids_here = np.frombuffer(tokens.read_buffer(width * (b - a)), f"<u{width}")
                                sums.append(zlib.crc32(ids_here.astype("<u4")))
                            yield pa.RecordBatch.from_arrays(
                                [ids, pa.array(here[:-1] + base), pa.array(np.diff(here)), pa.array(sums, pa.int64())],
                                schema.names,
                            )

    tasks = max(1, index.count())
    return index.select("part", "width", "first_token").repartition(tasks).mapInArrow(read, schema)
