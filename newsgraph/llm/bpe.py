"""Byte-level BPE encoding and decoding of documents. Both run in a single pass without a shuffle."""

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgraph.llm.arrays import lengths_to_offsets
from newsgraph.llm.batches import iter_slices
from newsgraph.llm.corpus import sanitize_text
from newsgraph.llm.splitting import Splitter
from newsgraph.llm.transducer import Merges, StreamDecoder, Transducer
from newsgraph.sources.filesystem import Folder

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern for the default vocabulary: contractions, words, numbers, other symbols and whitespace.
# Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IDS_PER_FEED = 4096


class _Codec:
    """Applies a vocabulary's encoding transducer and streaming decoder to Arrow batches."""

    def __init__(self, ids: dict, halves: dict, pattern: str):
        merges = Merges(ids, halves)
        self._split = Splitter(pattern)
        self._transducer = Transducer(merges)
        self._decoder = StreamDecoder(merges)

    @classmethod
    def of(cls, vocabulary: Broadcast) -> "_Codec":
        """Get or create the codec cached in the broadcast value.

        Workers keep broadcast values between tasks, so the determinised transducer states are reused too.
        """
        if "codec" not in vocabulary.value:
            vocabulary.value["codec"] = cls(**vocabulary.value)
        return vocabulary.value["codec"]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretokens = self._split(texts)
        dict_encoded = pa.concat_arrays(pretokens).dictionary_encode()
        ids = self._transducer.encode(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets([len(p) for p in pretokens])),
            ids.values,
        )

    def _stream(self, ids: np.ndarray) -> Iterator[str]:
        for start in range(0, len(ids), _IDS_PER_FEED):
            yield self._decoder.feed(ids[start : start + _IDS_PER_FEED])
        yield self._decoder.finish()

    def decode(self, batch: pa.ListArray) -> pa.Array:
        ids = batch.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(batch.value_lengths().to_numpy())
        return pa.array(
            ["".join(self._stream(ids[start:end])) for start, end in pairwise(offsets)],
            pa.string(),
        )


class Tokenizer:
    """BPE column functions for a vocabulary that is compiled once and broadcast to the executors."""

    def __init__(
        self, spark: SparkSession, merges: Merges, pattern: str = SPLIT_PATTERN
    ):
        vocabulary = {"ids": merges.ids, "halves": merges.halves, "pattern": pattern}
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        rank_file: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> "Tokenizer":
        """Read a ``.tiktoken`` file, by default :data:`DEFAULT_RANK_FILE` in the local folder ``$TOKENIZER_DIR``."""
        uri = (
            rank_file
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANK_FILE}"
        )
        folder, _, filename = uri.rpartition("/")
        lines = Folder(spark, folder or ".").read_file(filename).splitlines()
        return cls(spark, Merges.from_rank_lines(filter(None, lines)), pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs, without truncation or special tokens. Null text gives an empty array."""
        vocabulary = self._vocabulary

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_slice in iter_slices(texts):
                    yield _Codec.of(vocabulary).encode(texts[row_slice])

        return encode(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text. A null array gives ``''``; null or unknown IDs and malformed bytes give U+FFFD."""
        vocabulary = self._vocabulary

        @F.arrow_udf("string")
        def decode(batch: pa.Array) -> pa.Array:
            return _Codec.of(vocabulary).decode(batch)

        return decode(F.coalesce(ids, F.array()))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one Python worker call, returning a struct of ``token_ids`` and ``decoded``."""
        vocabulary = self._vocabulary

        @F.arrow_udf("token_ids array<int>, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                codec = _Codec.of(vocabulary)
                for ids in (
                    codec.encode(texts[row_slice]) for row_slice in iter_slices(texts)
                ):
                    yield pa.StructArray.from_arrays(
                        [ids, codec.decode(ids)], ["token_ids", "decoded"]
                    )

        return round_trip(sanitize_text(text))


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, decode: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add the columns ``token_ids``, ``n_tokens`` and, if ``decode`` is set, ``decoded``.

    Null text is treated as empty, and long text is never truncated. Duplicate rows are preserved, and empty input
    gives empty output. Existing columns with the same names as the outputs are overwritten.
    """
    if decode:
        round_trip = tokenizer.round_trip("text")
        encoded = docs.withColumns(
            {"token_ids": round_trip["token_ids"], "decoded": round_trip["decoded"]}
        )
    else:
        encoded = docs.withColumn("token_ids", tokenizer.encode("text"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))
