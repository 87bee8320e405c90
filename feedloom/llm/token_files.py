"""Token-id files: documents as Huffman-coded id blocks in ascending doc_id order.

A token file is a folder of two Parquet tables, so that it is written and read by
Spark on any store and a lost task is simply run again:

* ``code`` (id, length): the code lengths, from the id counts of all documents;
* ``blocks`` (part, block, doc_ids, n_ids, first_bytes, checkpoints, payload): each
  row decodes on its own.  ``part`` and ``block`` give the order; document i of a
  block has ``n_ids[i]`` ids from byte ``first_bytes[i]`` of the payload on, and
  ``checkpoints`` holds the bit offset, in the payload, of every 256th id of each
  document, so that reading can begin there.
"""

from __future__ import annotations

import itertools
import os
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.common import BLANKS, release_memory, remembered, staged, text_column
from feedloom.llm.huffman import Code, code_lengths

#: Ids between two checkpoints.
EVERY = 256
#: A block is closed once its payload has so many bytes.
BLOCK_BYTES = 1 << 20
#: Words whose ids a Python worker remembers.
CACHED_WORDS = 150_000
#: Bytes of text that are encoded at a time, or one longer text.
ENCODED_BYTES = 4 << 20
#: Documents whose ids are counted at a time.
_COUNTED = 500

BLOCKS = "part int, block int, doc_ids array<bigint>, n_ids array<bigint>, first_bytes array<bigint>, checkpoints array<bigint>, payload binary"

#: The first letter after the Latin alphabets.
_AFTER_LATIN = "\u0250"


def _bytes(test: Callable[[int], bool]) -> np.ndarray:
    """For each byte, whether it passes a test."""
    return np.array([test(byte) for byte in range(256)])


#: ASCII white space.
_BLANK = _bytes(BLANKS.encode().__contains__)
#: ASCII punctuation; an apostrophe may belong to the letters after it, as in "it's".
_MARK = _bytes(string.punctuation.replace("'", "").encode().__contains__)
#: ASCII letters and digits.
_PLAIN = _bytes((string.ascii_letters + string.digits).encode().__contains__)
#: The second bytes of the letters from U+00C0 to U+00FF, whose first byte is 0xC3.
_SECOND = _bytes(lambda byte: 0x80 <= byte < 0xC0 and chr(byte + 0x40).isalpha())


class TextEncoder:
    """Encodes whole texts, one after the other."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer

    def __call__(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian 32-bit integers."""
        return _ids(self.tokenizer, text).tobytes()

    def many(self, texts: list[bytes]) -> pa.Array:
        """The ids of each text, as binary values."""
        return pa.array(map(self, texts), pa.binary())


class WordEncoder(TextEncoder):
    """Encodes many texts at once, each of their distinct words only once.

    Exact for tokenizers that ignore case, drop white space, give the model each run of
    letters whole and never join a letter or digit with punctuation; wrong for others.
    """

    def __init__(self, tokenizer) -> None:
        super().__init__(tokenizer)
        self.known: dict[bytes, bytes] = {}
        self.mark = _ids(tokenizer, b"|")
        self.added = [token.content.lower().encode() for token in tokenizer.get_added_tokens_decoder().values()]
        #: Lower-case Latin letters as the model gets them.
        self.letters = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in map(chr, range(ord(_AFTER_LATIN))) if c.isalpha() and c == c.lower()} if tokenizer.pre_tokenizer else {}

    def __call__(self, text: bytes) -> bytes:
        return self.many([text])[0].as_py()

    def many(self, texts: list[bytes]) -> pa.Array:
        joined = b"\n".join([*texts, b""]).lower()
        if any(token in joined for token in self.added):
            # The tokenizer looks for these in the text as written; in lower case it would find others.
            whole = {place: super(WordEncoder, self).__call__(text) for place, text in enumerate(texts) if any(token in text.lower() for token in self.added)}
            if whole:
                others = self.many([b"" if place in whole else text for place, text in enumerate(texts)])
                return pa.array([whole.get(place, ids) for place, ids in enumerate(others.to_pylist())], pa.binary())
        words, counts = _words(joined, np.cumsum([len(text) + 1 for text in texts]))
        words = words.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        ids = list(map(self.known.get, distinct))
        places = [place for place, known in enumerate(ids) if known is None]
        if places:
            new = self._learn([distinct[place] for place in places])
            for place in places:
                ids[place] = new[distinct[place]]
            if len(self.known) < CACHED_WORDS:
                # Most words that come only once here are rare.
                often = np.bincount(words.indices) > 1
                self.known.update((distinct[place], ids[place]) for place in places if often[place])
        found = pa.array(ids, pa.large_binary()).take(words.indices)
        ends = np.frombuffer(found.buffers()[1], np.int64)[: len(found) + 1][counts]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(np.concatenate([[0], ends])), found.buffers()[2]]).cast(pa.binary())

    def _learn(self, new: list[bytes]) -> dict[bytes, bytes]:
        """Encode new words: those of Latin letters by the model alone, which is faster, others by the whole tokenizer."""
        latin, others, ids, ends, ids_of = [], [], [], [], self.tokenizer.model.tokenize
        for word, text in zip(new, b"\n".join(new).decode("utf-8", "replace").lower().split("\n"), strict=True):
            if text.isascii() and text.isalpha():
                tokens = ids_of(text)
            elif text.isalpha() and max(text) < _AFTER_LATIN:
                tokens = ids_of(text.translate(self.letters))
            else:
                others.append(word)
                continue
            latin.append(word)
            ids += [token.id for token in tokens]
            ends.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        found = dict(zip(latin, [data[a:b] for a, b in itertools.pairwise([0, *ends])], strict=True))
        return found | self._learn_together(others) if others else found

    def _learn_together(self, new: list[bytes]) -> dict[bytes, bytes]:
        """Encode words in one call, with a mark of one id after each."""
        joined = b" | ".join([*new, b""])
        ids = _ids(self.tokenizer, joined)
        ends = 4 * np.flatnonzero(ids == self.mark[0])
        if len(self.mark) == 1 and len(ends) == len(new) == joined.count(b"|"):
            data, ends = ids.tobytes(), ends.tolist()
            return dict(zip(new, [data[a:b] for a, b in zip([0, *[e + 4 for e in ends]], ends, strict=False)], strict=True))
        return {word: _ids(self.tokenizer, word).tobytes() for word in new}


def _words(joined: bytes, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of joined texts, and the number of words before each of the places ``ends``.

    Words end at white space, and at punctuation after a letter or digit.
    """
    data = np.frombuffer(joined, np.uint8)
    kept, marks = ~_BLANK[data], _MARK[data]
    first = kept.copy()
    first[1:] &= ~kept[:-1]
    after = np.flatnonzero(marks[1:] & kept[:-1] & ~marks[:-1]) + 1
    before = data[after - 1]
    first[after[_PLAIN[before] | (_SECOND[before] & (data[after - 2] == 0xC3))]] = True
    offsets = np.append(np.flatnonzero(first[kept]), np.count_nonzero(kept)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[kept])])
    return words, np.searchsorted(np.flatnonzero(first), ends)


def _ids(tokenizer, text: bytes) -> np.ndarray:
    return np.array(tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)[0].ids, "<u4")


def text_encoder(tokenizer_json: str, by_word: bool) -> TextEncoder:
    """An encoder of UTF-8 texts, kept in a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return (WordEncoder if by_word else TextEncoder)(Tokenizer.from_str(tokenizer_json))


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int, by_word: bool = False) -> DataFrame:
    """(doc_id, ids): the ids of each whole text and the end id, as little-endian 32-bit integers.

    ``tokenizer`` is a file that only the Spark driver reads.  ``by_word`` is faster but suits
    only some tokenizers: see ``WordEncoder``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = remembered(text_encoder, content, by_word)
        for batch in batches:
            share = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64)) // ENCODED_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(batch)]
            for begin, stop in itertools.pairwise(cuts):
                part = batch.slice(begin, stop - begin)
                ids = pc.binary_join_element_wise(encoder.many(part.column(1).to_pylist()), end, b"")
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])
            del batch, part, ids
            release_memory()

    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return texts.mapInArrow(encode, T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType())]))


def id_counts(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; one number per id of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for begin in range(0, len(batch), _COUNTED):
                ids = b"".join(batch.column(0).slice(begin, _COUNTED).to_pylist())
                more = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
                more[: len(total)] += total
                total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_token_file(docs: DataFrame, folder: str, tokenizer: str, end_id: int, by_word: bool = False) -> None:
    """Encode all documents into a new token file at ``folder``.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text has only the end id.  Rows with the same doc_id follow each other, those
    with fewer ids first.  No documents give a file without blocks.
    """
    spark = docs.sparkSession
    encoded = staged(encode_texts(docs, tokenizer, end_id, by_word), "token-ids", compression="zstd")
    lengths = code_lengths(id_counts(encoded))
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist(), strict=True)), "id int, length int").coalesce(1).write.parquet(f"{folder}/code")

    def start():
        code = remembered(_code, lengths.tobytes())  # in place of the words and their ids

        def bits(ids: bytes) -> tuple[int, bytes, list[int]]:
            payload, checkpoints = code.encode(np.frombuffer(ids, "<u4"), EVERY)
            return len(ids) // 4, payload, checkpoints

        return bits

    coded = text_column(start, "n long, payload binary, checkpoints array<bigint>")
    packed = encoded.select("doc_id", coded("ids").alias("c")).select("doc_id", "c.*")
    ordered = _by_range(packed, encoded).sortWithinPartitions("doc_id", "n", "payload")
    ordered.mapInArrow(_blocks, BLOCKS).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def _code(lengths: bytes) -> Code:
    return Code(np.frombuffer(lengths, np.int64))


def _by_range(packed: DataFrame, ids: DataFrame) -> DataFrame:
    """``packed`` in partitions of ascending doc_id, cut by reading only the doc_id column of ``ids``.

    ``repartitionByRange`` would code all documents once more to find the cuts.
    """
    parts = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = ids.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5])).first()[0] or []
    part = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut < F.col("doc_id")))
    return packed.repartitionById(len(cuts) + 1, part)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the coded documents of one range, in order, to blocks."""
    part, number = TaskContext.get().partitionId(), 0
    docs, counts, firsts, checkpoints, payload = [], [], [], [], bytearray()

    def block() -> pa.RecordBatch:
        longs = pa.list_(pa.int64())
        columns = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([docs], longs), pa.array([counts], longs), pa.array([firsts], longs), pa.array([np.concatenate(checkpoints)], longs), pa.array([bytes(payload)], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["part", "block", "doc_ids", "n_ids", "first_bytes", "checkpoints", "payload"])

    for batch in batches:
        for doc_id, n, data, offsets in zip(*batch.columns, strict=True):
            docs.append(doc_id.as_py())
            counts.append(n.as_py())
            firsts.append(len(payload))
            checkpoints.append(offsets.values.to_numpy() + 8 * len(payload))
            payload += data.as_py()
            if len(payload) >= BLOCK_BYTES:
                yield block()
                docs, counts, firsts, checkpoints, payload, number = [], [], [], [], bytearray(), number + 1
    if docs:
        yield block()


def _before(column: str, order: WindowSpec) -> Column:
    """The sum of a column over the earlier rows."""
    return F.coalesce(F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def read_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids): each document's ids and the number of ids before it in the file.

    ``ids`` holds little-endian 32-bit integers.
    """
    code = spark.read.parquet(f"{folder}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 0, np.int64)
    lengths[code["id"]] = code["length"]
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")

    # Ids before each block: those of earlier parts, then those of earlier blocks of its part.
    sizes = blocks.select("part", "block", F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", _before("n", Window.orderBy("part")).alias("parts_before"))
    within = _before("n", Window.partitionBy("part").orderBy("block"))
    starts = sizes.select("part", "block", within.alias("blocks_before")).join(parts, "part").select("part", "block", (F.col("parts_before") + F.col("blocks_before")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Code(lengths)
        for batch in batches:
            for start, doc_ids, n_ids, checkpoints, payload in zip(*batch.columns, strict=True):
                counts = n_ids.values.to_numpy()
                runs = -(-counts // EVERY)
                run_sizes = np.full(runs.sum(), EVERY)
                run_sizes[np.cumsum(runs) - 1] = counts - (runs - 1) * EVERY
                ids = table.decode(payload.as_py(), checkpoints.values.to_numpy(), run_sizes).astype("<u4")
                ends = np.cumsum(counts)
                texts = [ids[a:b].tobytes() for a, b in zip(ends - counts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(start.as_py() + ends - counts, pa.int64()), pa.array(texts, pa.binary())], ["doc_id", "start", "ids"])

    placed = blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "n_ids", "checkpoints", "payload")
    return placed.mapInArrow(decode, "doc_id long, start long, ids binary")

