"""Token counts of whole texts, however long they are.

A long text goes through the tokenizer in overlapping chunks.  Each chunk's
tokens are counted up to every boundary that is proven stable, and neighbours
are joined at a boundary that both have.  Where an overlap holds none, as in a
long run without white space, it widens until one is found.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockline.llm.tokens import KNOWN_LENGTH, KNOWN_PIECES, PIECE, tokenizer_spec
from dockline.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 512
# Characters of a chunk, and how many of them its neighbour sees too.
CHUNK_LENGTH = 1 << 15
OVERLAP_LENGTH = 1 << 9
# How much wider an overlap without a common boundary becomes.
WIDENING = 4
# Characters of short texts whose new pieces go through the tokenizer together.
GROUP_LENGTH = 1 << 22


class TokenCounter:
    """Counts tokens as the tokenizer gives them for whole texts.

    No special token is added; strings of special tokens inside a text are
    treated as the tokenizer does by default.  A boundary is stable where white
    space follows another character: a pre-tokenizer that splits before white
    space always splits there, whatever lies on either side, so the pieces
    between two such boundaries have the same tokens in every chunk.  Each
    distinct piece is encoded once and then looked up.
    """

    _made: dict[int, TokenCounter] = {}

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    @classmethod
    def of(cls, spec: str) -> TokenCounter:
        """The counter of this process for a tokenizer, kept for its next tasks."""
        if hash(spec) not in cls._made:
            cls._made[hash(spec)] = cls(spec)
        return cls._made[hash(spec)]

    def count(self, texts: Iterable[str | None], chunk: int = CHUNK_LENGTH, overlap: int = OVERLAP_LENGTH) -> Iterator[int]:
        """The number of tokens of each text; null counts as empty."""
        group, size = [], 0
        for text in texts:
            if len(text or "") > chunk + overlap:
                yield from map(sum, self._piece_counts(group))
                yield self.count_long(text, chunk, overlap)
                group, size = [], 0
                continue
            group.append(PIECE.findall(text or ""))
            size += len(text or "")
            if size > GROUP_LENGTH:
                yield from map(sum, self._piece_counts(group))
                group, size = [], 0
        yield from map(sum, self._piece_counts(group))

    def count_long(self, text: str, chunk: int = CHUNK_LENGTH, overlap: int = OVERLAP_LENGTH) -> int:
        """The number of tokens of one text, chunk by chunk."""
        total, joint, end = 0, 0, chunk
        left, left_tokens = self._boundaries(text, 0, end)
        while end < len(text):
            shared = overlap
            while True:
                right, right_tokens = self._boundaries(text, max(0, end - shared), end + chunk)
                common = left.keys() & right.keys()
                if common:
                    break
                shared *= WIDENING
                # Chunks grow along, so a long run is not encoded again and again.
                chunk = max(chunk, shared)
            splice = max(common)
            total += left[splice] - left[joint]
            joint, end = splice, end + chunk
            # What lies before the splice is settled.
            left = {place: tokens for place, tokens in right.items() if place >= splice}
            left_tokens = right_tokens
        return total + left_tokens - left[joint]

    def _boundaries(self, text: str, start: int, end: int) -> tuple[dict[int, int], int]:
        """Tokens of a chunk before each of its stable boundaries, and in all."""
        pieces = PIECE.findall(text, start, end)
        [counts] = self._piece_counts([pieces])
        places = accumulate(map(len, pieces), initial=start)
        before = dict(zip(places, accumulate(counts, initial=0)))
        tokens = before.pop(min(end, len(text)))
        if start:
            before.pop(start, None)  # the cut itself proves nothing
        return before, tokens

    def _piece_counts(self, group: list[list[str]]) -> Iterator[list[int]]:
        missing = list(set().union(*group).difference(self.known))
        encoded = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
        # Frequent pieces come early, so a full store keeps what it has.
        room = max(0, KNOWN_PIECES - len(self.known))
        self.known.update(zip(missing, map(len, encoded)))
        for pieces in group:
            yield list(map(self.known.__getitem__, pieces))
        for number, piece in enumerate(missing):
            if number >= room or len(piece) > KNOWN_LENGTH:
                del self.known[piece]


def count_tokens(documents: DataFrame, spec: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Count the tokens of every document's whole text.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (of the text in
    UTF-8), ``n_tokens`` and ``over_limit``, whether those are more than
    ``max_tokens``.  Null and empty texts have no bytes and no tokens.  Repeated
    rows are counted alike, and other columns are ignored.

    ``spec`` is the JSON text of a tokenizer without a normalizer whose
    pre-tokenizer splits before white space, such as a byte-level one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(spec)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter.of(shared.value)
        for batch in batches:
            tokens = pa.array(counter.count(text.as_py() for text in batch.column(1)), pa.int64())
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, tokens], ["doc_id", "n_bytes", "n_tokens"])

    counted = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.select("*", (F.col("n_tokens") > max_tokens).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents of a folder of tables."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_spec(TOKENIZER))
