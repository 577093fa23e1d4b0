"""Token counts of whole texts under a byte-pair vocabulary, without producing the tokens.

Byte-pair encoding starts from single characters and keeps merging the adjacent pair whose
joined text ranks best in the vocabulary. Every merge removes one symbol, so a count needs only
the number of merges. Pairs wait in a heap, symbols form a linked list, and each merge touches
its two neighbours. Characters that the vocabulary lacks count one token per UTF-8 byte.

Texts are normalised by the tokenizer's own library. As no vocabulary entry continues past the
start of a new word, words are merged separately and their counts remembered in a table of
bounded size per Python worker."""

from __future__ import annotations

import functools
import heapq
import re
from operator import add

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a space
REMEMBERED_WORDS = 1_000_000


class PairMerger:
    """Counts tokens with the ranks of one SentencePiece byte-pair model."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        usable = [i for i in range(p.get_piece_size())
                  if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))]
        self.rank = {p.id_to_piece(i): -p.get_score(i) for i in usable}
        joined = [piece for piece in self.rank if len(piece) > 1]
        # Characters that no longer entry contains never merge, so texts may be cut around them.
        alone = "".join(re.escape(c) for c in "\n\t" if not any(c in piece for piece in joined))
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in joined):
            self.units = re.compile(f"[{alone}]|[^{alone}]+" if alone else "(?s:.+)")
        else:
            self.units = re.compile((f"[{alone}]|" if alone else "")
                                    + f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+")
        self.known: dict[str, int] = {}

    def merged_count(self, text: str) -> int:
        """Initial symbols minus merges, plus the extra bytes of unknown characters."""
        ranked, n = self.rank.get, len(text)
        symbols: list[str | None] = list(text)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank, left, pair) for left, pair in enumerate(map(add, text, text[1:]))
                if (rank := ranked(pair)) is not None]
        heapq.heapify(heap)
        left_over = n
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if symbols[left] is None or right == n or symbols[left] + symbols[right] != pair:
                continue  # one side was merged meanwhile
            symbols[left], symbols[right] = pair, None
            left_over -= 1
            following = after[left] = after[right]
            if following < n:
                before[following] = left
                longer = pair + symbols[following]
                if (rank := ranked(longer)) is not None:
                    heapq.heappush(heap, (rank, left, longer))
            previous = before[left]
            if previous >= 0:
                longer = symbols[previous] + pair
                if (rank := ranked(longer)) is not None:
                    heapq.heappush(heap, (rank, previous, longer))
        if text.isascii():
            return left_over
        return left_over + sum(len(s.encode()) - 1 for s in symbols
                               if s and len(s) == 1 and s not in self.rank)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        known, total = self.known, 0
        for unit in self.units.findall(self.processor.normalize(text)):
            n = known.get(unit)
            if n is None:
                n = self.merged_count(unit)
                if len(unit) <= 64:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    known[unit] = n
            total += n
        return total


@functools.lru_cache(maxsize=2)
def merger_of(model: bytes) -> PairMerger:
    """One merger per Python worker and model, so remembered words serve all its batches."""
    return PairMerger(model)


def token_counter(spark, model_path: str):
    """A column function counting the tokens of a text column with the model at
    ``model_path``, a file the calling process can read; tasks get its content by broadcast."""
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        merger = merger_of(model.value)
        return pd.Series([merger.count(t) for t in texts], dtype="int64")

    return count


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096,
                 text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) in place of the text. A null or empty text has 0 of both. Columns of those names in
    the input are replaced; all other columns, repeated rows included, pass through."""
    body: Column = F.coalesce(F.col(text), F.lit(""))
    counter = token_counter(docs.sparkSession, model_path)
    return (docs.withColumn("n_bytes", F.octet_length(body).cast("long"))
            .withColumn("n_tokens", counter(body))
            .withColumn("over_limit", F.col("n_tokens") > F.lit(limit))
            .drop(text))
