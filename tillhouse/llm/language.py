"""Compression-based language identification.

Each language has a zstandard dictionary of raw sample text. A document is assigned the language
whose dictionary compresses it best, unless the margin over the runner-up is too small.
"""

from collections.abc import Mapping
from functools import cached_property

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    when,
)

from tillhouse.llm.columns import (
    make_elementwise_udf,
    sanitize_text,
    with_struct_fields,
)
from tillhouse.llm.sampling import uniform_hash
from tillhouse.operators.joins import LookupTable

UNDETERMINED = "und"
TRAINING_ROWS = 2_000
DICTIONARY_PASSAGES = 1_000
PASSAGE_CHARS = 250
MIN_MARGIN = 0.01
COMPRESSION_LEVEL = 3
# Compress in independent frames so that a long text cannot act as its own dictionary.
FRAME_BYTES = 2_048


def fit_dictionaries(
    documents: DataFrame,
    training_rows: int = TRAINING_ROWS,
    max_passages: int = DICTIONARY_PASSAGES,
) -> dict[str, bytes]:
    """Build a dictionary for each non-null `lang` whose texts contain letters, most frequent first.

    About `training_rows` documents are sampled per language, regardless of its frequency. They are
    split into passages of `PASSAGE_CHARS`, and at most `max_passages` distinct passages are kept.
    """
    labelled = documents.select("doc_id", "lang", "text").filter(
        col("lang").isNotNull()
    )
    labelled = labelled.filter(col("text").rlike(r"\p{L}"))
    lang_counts = LookupTable(labelled.groupBy("lang").count(), "lang")
    sample = lang_counts.join(labelled).filter(
        uniform_hash("doc_id", "text") * col("count") < training_rows
    )
    passages = regexp_extract_all(_normalized_text(), lit(f".{{1,{PASSAGE_CHARS}}}"), 0)
    candidates = sample.select("lang", explode(passages).alias("passage")).distinct()
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(uniform_hash("passage"))
    )
    selected = candidates.withColumn("place", rank).filter(col("place") <= max_passages)
    content = array_join(sort_array(collect_list("passage")), "")
    text_by_lang = dict(selected.groupBy("lang").agg(content).collect())
    sorted_counts = sorted(
        lang_counts.table.collect(), key=lambda row: (-row["count"], row["lang"])
    )
    return {
        lang: text_by_lang[lang].encode()
        for lang, _ in sorted_counts
        if lang in text_by_lang
    }


def identify_language(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add `closest`, `margin` and `language` based on each row's full text, without a shuffle.

    `closest` is the language that compresses the text best; ties go to the first one listed.
    `margin` is the relative size reduction over the runner-up, or over dictionary-free compression
    if there is only one language. `language` is `closest`, or `und` if `margin` < `min_margin`.
    Both are `und` if the text is null or has no letters, or if `dictionaries` is empty.
    """
    classifier = _LanguageClassifier(dictionaries)
    prediction = make_elementwise_udf(
        classifier.closest, "closest string, margin double"
    )(_normalized_text().cast("binary"))
    language = when(col("margin") >= min_margin, col("closest")).otherwise(UNDETERMINED)
    return with_struct_fields(documents, prediction).withColumn("language", language)


def _normalized_text() -> Column:
    """Return `text` as lowercase, space-prefixed words, or an empty string if it has no letters."""
    text = sanitize_text("text")
    words = regexp_replace(concat(lit(" "), lower(text)), r"[^\p{L}\p{M}]+", " ")
    return when(text.rlike(r"\p{L}"), words).otherwise("")


class _LanguageClassifier:
    """Classifies text using per-language compressors, created lazily in each task."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.dictionaries = dict(dictionaries)

    def closest(self, text: bytes) -> tuple[str, float]:
        """Return the best-matching language and its margin over the runner-up."""
        if not text or not self.dictionaries:
            return UNDETERMINED, 0.0
        frames = [
            text[start : start + FRAME_BYTES]
            for start in range(0, len(text), FRAME_BYTES)
        ]
        sizes = {
            lang: _compressed_size(frames, compressor)
            for lang, compressor in self._compressors.items()
        }
        best_lang, *other_langs = sorted(sizes, key=sizes.get)
        runner_up_size = (
            sizes[other_langs[0]]
            if other_langs
            else _compressed_size(frames, _make_compressor(b""))
        )
        return best_lang, max(1 - sizes[best_lang] / runner_up_size, 0.0)

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        return {
            lang: _make_compressor(content)
            for lang, content in self.dictionaries.items()
        }


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL, source_size=FRAME_BYTES, dict_size=len(content), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _compressed_size(frames: list[bytes], compressor: zstandard.ZstdCompressor) -> int:
    return sum(len(compressor.compress(frame)) for frame in frames)
