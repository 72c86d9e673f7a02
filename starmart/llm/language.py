"""Language identification by compression.

Each language has a zstandard dictionary of its own raw text. A text is cut into
blocks, each block is compressed with every dictionary, and the language whose
dictionary gives the fewest bytes is chosen: text that repeats the strings of its
language costs less. Blocks are compressed on their own, so that a long text is
judged by the dictionaries and not by its own repetitions. When the best two
languages are closer than ``MIN_MARGIN`` of the size, the answer is not accepted.

Dictionaries hold up to ``DICTIONARY_BYTES`` from at most ``SAMPLE_PER_LANGUAGE``
texts of a language. A text that is NULL or has no letter is ``und`` with score 0
and not accepted, and so is every text when no language was learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.sampling import fold, sample_ids
from starmart.llm.texts import read_documents, slices

DICTIONARY_BYTES = 48_000
SAMPLE_PER_LANGUAGE = 300
SAMPLE_CHARS = 20_000
BLOCK_BYTES = 2_048
MIN_MARGIN = 0.002
UNDETERMINED = "und"
HELD_OUT_FOLD, FOLDS = 2, 4

_GUESS = "struct<lang: string, score: double, accepted: boolean>"
_GUESS_ARROW = pa.struct({"lang": pa.string(), "score": pa.float64(), "accepted": pa.bool_()})


def plain_texts(texts: pa.Array) -> pa.Array:
    """Lower-case words with single spaces between them; NULL and letterless texts are empty."""
    words = pc.utf8_trim_whitespace(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+", " "))
    # Signs such as emoji carry marks too, and marks alone are no word.
    return pc.if_else(pc.match_substring_regex(words, r"\pL"), words, "")


def learn_dictionaries(documents: DataFrame, learnable: Column | None = None) -> dict[str, bytes]:
    """Raw dictionary content per language from a bounded sample of documents with a language."""
    rows = documents.where(learnable) if learnable is not None else documents
    rows = rows.where(F.length("text").between(1, SAMPLE_CHARS) & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    ids = sample_ids(rows, "lang", SAMPLE_PER_LANGUAGE)
    # The sample's ids are few by construction.
    sample = rows.join(F.broadcast(ids), ["doc_id", "lang"]).toPandas().sort_values(["lang", "doc_id", "text"])
    found = {}
    for lang, texts in sample.groupby("lang")["text"]:
        plain = [x for x in plain_texts(pa.array(texts.drop_duplicates(), pa.string())).to_pylist() if x]
        if plain:
            # Every text gives an equal share, so that one long text does not fill the dictionary.
            longer = sorted((x.encode() for x in plain), key=len)
            parts, left = [], DICTIONARY_BYTES
            for i, x in enumerate(longer):
                share = left // (len(longer) - i)
                parts.append(x[:share])
                left -= len(parts[-1])
            found[str(lang)] = b" ".join(parts)
    return found


class LanguageGuesser:
    def __init__(self, dictionaries: dict[str, bytes], level: int = 5):
        self.languages = sorted(dictionaries)
        self._compressors = []
        for lang in self.languages:
            d = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=level)
            self._compressors.append(
                zstandard.ZstdCompressor(level=level, dict_data=d, write_checksum=False, write_content_size=False, write_dict_id=False)
            )

    def sizes(self, text: str) -> list[int]:
        """Compressed bytes of the text with each language's dictionary."""
        data = text.encode()
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        return [sum(len(c.compress(b)) for b in blocks) for c in self._compressors]

    def guess(self, text: str) -> tuple[str, float, bool]:
        """Language, score and whether the margin is wide enough for a ``plain`` text."""
        if not text or not self.languages:
            return UNDETERMINED, 0.0, False
        sizes = np.array(self.sizes(text), float)
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        margin = float((others.min() - sizes[best]) / others.min()) if len(others) else 1.0
        return self.languages[best], 1 - 0.5 * float(np.exp(-20 * margin)), margin >= MIN_MARGIN


def language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct ``lang, score, accepted`` for a text column."""

    @F.arrow_udf(_GUESS)
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        guesser = LanguageGuesser(dictionaries)
        for texts in batches:
            found = [guesser.guess(x) for part in slices(texts) for x in plain_texts(part).to_pylist()]
            yield pa.array([dict(zip(("lang", "score", "accepted"), x)) for x in found], _GUESS_ARROW)

    return guess(text)


def is_held_out() -> Column:
    return fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Guess every document's language with dictionaries learned outside the held-out fold."""
    documents = read_documents(spark, folder)
    dictionaries = learn_dictionaries(documents, ~is_held_out())
    found = documents.select("doc_id", is_held_out().alias("held_out"), language(F.col("text"), dictionaries).alias("guess"))
    return found.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"), "guess.accepted"
    )


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose language is told with a sufficient margin, with all their columns."""
    return documents.where(language(F.col("text"), learn_dictionaries(documents))["accepted"])
