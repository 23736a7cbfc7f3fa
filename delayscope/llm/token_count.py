"""Count the tokens of texts under a byte-pair vocabulary, without encoding them.

Merging starts from single characters and repeatedly joins the adjacent pair
with the lowest rank (the leftmost of equal ones). A heap yields the next pair
and a linked list keeps neighbours, so a word of n characters takes
O(n log n). The count is the number of starting symbols minus the merges; no
token ids are made. Characters the vocabulary lacks count once per UTF-8 byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.config import ship_package

SPACE = "▁"  # stands for a blank in the vocabulary's pieces
CACHED_WORDS = 500_000  # words whose counts a worker remembers before it starts afresh
LONG_TEXT = 1 << 20  # characters from which a text's words aren't listed all at once


class PairCounter(dict):
    """Token counts by word, for a vocabulary given as a rank per piece."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        joined = [piece for piece in ranks if len(piece) > 1]
        # A text can be cut where no piece reaches across: in front of blanks
        # that follow other characters, and around line breaks.
        whole = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in joined)
        alone = "" if any("\n" in piece for piece in joined) else "\n"
        self.words = re.compile("(?s).+" if whole else
                                f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + ("|\n+" if alone else ""))

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self[word] = self.merge(word)
        return count

    def merge(self, word: str) -> int:
        """Merge one word and return how many symbols are left."""
        ranks, parts, end = self.ranks, list(word), len(word)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        heap = [(ranks[pair], at, pair) for at in range(end - 1)
                if (pair := word[at:at + 2]) in ranks]
        heapify(heap)
        count = end
        while heap:
            _, at, pair = heappop(heap)
            right = after[at]
            if right >= end or not parts[at] or parts[at] + parts[right] != pair:
                continue  # one of the two has been merged since
            parts[at], parts[right] = pair, ""
            count -= 1
            after[at] = follower = after[right]
            if follower < end:
                before[follower] = at
                if (longer := pair + parts[follower]) in ranks:
                    heappush(heap, (ranks[longer], at, longer))
            left = before[at]
            if left >= 0 and (longer := parts[left] + pair) in ranks:
                heappush(heap, (ranks[longer], left, longer))
        return count + sum(len(part.encode()) - 1 for part in parts if part and part not in ranks)

    def count(self, text: str) -> int:
        """Tokens of a text; a blank is put in front of a text that isn't empty."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        words = (self.words.findall(text) if len(text) < LONG_TEXT
                 else (m[0] for m in self.words.finditer(text)))
        return sum(map(self.__getitem__, words))


def read_ranks(model: bytes) -> dict[str, float]:
    """The rank of every piece of a serialised SentencePiece byte-pair model.

    Only models that leave texts as they are and spell unknown characters in
    bytes are taken; others raise ValueError, as their counts would be wrong.
    """
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    proto = ModelProto()
    proto.ParseFromString(model)
    normal, trained = proto.normalizer_spec, proto.trainer_spec
    kinds = {p.type for p in proto.pieces}
    if (trained.model_type != trained.BPE or not trained.byte_fallback
            or trained.treat_whitespace_as_suffix or normal.precompiled_charsmap
            or normal.remove_extra_whitespaces or not normal.add_dummy_prefix
            or not normal.escape_whitespaces
            or kinds & {ModelProto.SentencePiece.USER_DEFINED, ModelProto.SentencePiece.UNUSED}):
        raise ValueError("not a byte-pair model with byte fallback and unchanged text")
    return {p.piece: -p.score for p in proto.pieces if p.type == ModelProto.SentencePiece.NORMAL}


def _counter(model):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PairCounter(read_ranks(model.value))
        for batch in batches:
            tokens = [counter.count(text.as_py() or "") for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])
    return count


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document's whole text, and whether it is over ``limit``.

    ``docs`` has (doc_id, text); ``model_path`` is a SentencePiece file the
    driver can read (it is a few hundred kilobytes and goes to the workers).
    A null text counts as empty: no bytes, no tokens. Each row is counted by
    itself, so repeated rows, null ids and other columns don't matter.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    texts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                        .alias("n_bytes"), "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return texts.mapInArrow(_counter(model), schema).withColumn(
        "over_limit", F.col("n_tokens") > limit)
