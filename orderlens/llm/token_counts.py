"""Token counts of whole texts under a SentencePiece BPE model, without encoding most of the text.

No piece of such a vocabulary has a space after another character, so no merge ever
crosses the border between a word and the space behind it. A text can therefore be cut
there into pre-tokens that are counted one by one. Most pre-tokens are vocabulary
strings that encode alone as exactly one token. Which ones do is proved once for the
whole vocabulary; only the other pre-tokens go through the merges, each distinct one once
per task as far as memory allows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside the vocabulary; in a text it reads as one

#: A space that ends a pre-token: the one behind a character that is no space itself.
BORDER = re.compile(f"(?<=[^ {SPACE}]) ")

#: Merged pre-tokens remembered per task, by number and by length of each.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64


def whole_tokens(model: bytes) -> list[str]:
    """The pre-tokens, without their leading space, that encode alone as one token.

    Every vocabulary string that starts with a space is encoded by the model itself.
    Raises ValueError if the vocabulary has a piece that crosses a pre-token border.
    """
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        raise ValueError("the vocabulary has pieces that reach over the end of a word")
    alone = [p[1:].replace(SPACE, " ") for p in pieces if p.startswith(SPACE) and p != SPACE]
    return [p for p, ids in zip(alone, encoder.encode(alone), strict=True) if len(ids) == 1]


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens), one row per input row.

    Counts equal those of the library's plain ``encode``: no begin or end tokens, special
    strings read as text, nothing cut off. A null text reads as empty and has no tokens.
    The model file (under a megabyte) is read here and sent along with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    alone = whole_tokens(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        single = dict.fromkeys(alone, 1)
        single[""] = 1  # a lone space at the end of a text
        known = dict(single)
        for batch in batches:
            counts = []
            for text in batch.column(1).to_pylist():
                if not text:
                    counts.append(0)
                    continue
                parts = BORDER.split(text) if "  " in text or text[0] == " " or SPACE in text else text.split(" ")
                rest = [p for p in set(parts) if p not in known]
                merged = dict(zip(rest, map(len, encoder.encode(rest)), strict=True)) if rest else {}
                known.update(merged)
                counts.append(sum(map(known.__getitem__, parts)))
                for part in merged:
                    if len(part) > LONGEST_REMEMBERED:
                        del known[part]
                if len(known) > REMEMBERED:
                    known = dict(single)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes")
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), size).mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
