"""Language identification by compression against a dictionary per language."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents per language that its dictionary is made of.
SAMPLE_DOCUMENTS = 200
#: Bytes of a dictionary; every sampled document gives an equal share at most.
DICTIONARY_BYTES = 1 << 16
#: Text is compressed in pieces of this many bytes, so a long text does not become its own dictionary.
PIECE_BYTES = 1 << 12
LEVEL = 5

_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> bytes:
    """The text in lower case, with one space for every run of other characters than letters."""
    return _NO_LETTERS.sub(" ", text.lower()).encode()


def fit_languages(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, bytes]:
    """A raw-content dictionary for every ``lang`` of ``labelled`` (doc_id, text, lang).

    It holds equal shares of ``sample_documents`` documents per language, chosen by a hash of ``doc_id``; a
    longer document gives a stretch from a place chosen alike.
    The language with the most documents comes first.
    Rows without text or language are ignored.
    """
    usable = labelled.select("doc_id", "lang", "text").where("lang is not null and length(trim(text)) > 0")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample_documents).select("doc_id"))
    share = DICTIONARY_BYTES // sample_documents
    # Some more characters than that, as marks and digits are left out.
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.char_length("text") - 2 * share, F.lit(0)) + 1).cast("int") + 1
    texts = usable.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", F.substring("text", start, F.lit(2 * share)).alias("text"))
    table = texts.toPandas().sort_values(["lang", "doc_id"])
    frequent_first = [row.lang for row in usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    return {lang: b" ".join(letters_only(text)[:share] for text in table.text[table.lang == lang])
            for lang in frequent_first}


def identify(documents: DataFrame, dictionaries: dict[str, bytes], min_score: float = 0.99) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every document.

    Each text is compressed once per language with that language's dictionary; the smallest
    output names the language, the one with the most training documents if several are equal. Read as code lengths,
    the sizes give ``score``, the chance of the chosen language against the others; ``accepted``
    is false where it is below ``min_score``, so that a narrow choice can be rejected. A text
    without any letter, or NULL, gets ``und``, score 0 and is not accepted. Every text is read
    whole; only its ``text`` is looked at.
    """
    languages = list(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        coders = []
        for lang in languages:
            dictionary = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False).compress)
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1).to_pylist():
                if not coders or text is None or not any(map(str.isalpha, text)):
                    names.append("und")
                    scores.append(0.0)
                    continue
                data = letters_only(text)
                pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
                sizes = np.array([sum(len(code(piece)) for piece in pieces) for code in coders])
                names.append(languages[int(sizes.argmin())])
                scores.append(float(1 / np.exp2(-8.0 * np.minimum(sizes - sizes.min(), 100)).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    found = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
    return found.withColumn("accepted", F.col("score") >= min_score)
