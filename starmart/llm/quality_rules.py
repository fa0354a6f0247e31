"""Document quality filters based on word counts and compression ratios.

The compression ratio of prose falls within a narrow band. Boilerplate and repetitive text fall
below it, and encoded or random data above it. Short texts compress less well than long ones, so the
band depends on length. Fixed-size chunks are also checked, because a document that mixes repetitive
and incompressible content can have a normal overall ratio.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from starmart.llm.arrays import map_texts
from starmart.llm.corpus import Corpus

SYMBOLS = b"#*$%&|<>"

# (bytes, min ratio, max ratio) of compressed to raw size, wide enough for prose in both alphabetic
# and ideographic scripts. Limits between two entries are interpolated on the log of the length.
PROSE_COMPRESSION_BANDS = (
    (16, 0.80, 2.00),
    (64, 0.55, 1.30),
    (256, 0.38, 1.00),
    (1024, 0.26, 0.76),
    (4096, 0.20, 0.70),
    (65536, 0.14, 0.62),
    (1048576, 0.10, 0.58),
)

VERDICT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "band_failed": pa.bool_(),
        "reason": pa.string(),
        "compression_ratio": pa.float64(),
        "n_chunks": pa.int64(),
        "n_repetitive_chunks": pa.int64(),
        "n_incompressible_chunks": pa.int64(),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.5

    def band(self, num_bytes: int) -> tuple[float, float]:
        """Return the minimum and maximum acceptable compression ratio for a text of `num_bytes`."""
        sizes, min_ratios, max_ratios = zip(*self.bands, strict=True)
        log_size = np.log(max(num_bytes, 1))
        knots = np.log(sizes)
        return np.interp(log_size, knots, min_ratios), np.interp(
            log_size, knots, max_ratios
        )


DEFAULT_RULES = QualityRules()


def judge_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Add the `VERDICT_TYPE` columns: quality metrics, `kept` and the rejection `reason`.

    `base_failed` flags too few words or too many words in repeated n-grams, and `band_failed`
    flags a compression ratio outside its band. Null and empty texts have no words and fail. Rows
    are evaluated independently, without a shuffle, so null ids and duplicate rows have no effect.
    """
    corpus = Corpus(docs)
    return corpus.restore_fields(corpus.rows, _verdict_column(corpus.text, rules))


def drop_low_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass `judge_quality`, unchanged."""
    corpus = Corpus(docs)
    return corpus.restore(
        corpus.rows.filter(_verdict_column(corpus.text, rules)["kept"])
    )


def _verdict_column(text: Column, rules: QualityRules) -> Column:
    return map_texts(
        text,
        partial(verdicts, rules=rules),
        from_arrow_type(VERDICT_TYPE).simpleString(),
    )


def verdicts(texts: pa.Array, rules: QualityRules) -> pa.Array:
    """Evaluate the quality rules and return one `VERDICT_TYPE` struct per text."""
    compressor = zstandard.ZstdCompressor(level=rules.level, write_content_size=False)
    min_chunk_ratio, max_chunk_ratio = rules.band(rules.chunk_bytes)

    def compression_ratio(data: bytes) -> float:
        return len(compressor.compress(data)) / len(data) if data else 1.0

    def evaluate_text(text: bytes) -> tuple:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        num_repeated = _count_words_in_repeated_ngrams(words, rules.window_words)
        ratio, (min_ratio, max_ratio) = compression_ratio(text), rules.band(len(text))
        ends = range(rules.chunk_bytes, len(text) + 1, rules.chunk_bytes)
        chunk_ratios = [
            compression_ratio(text[end - rules.chunk_bytes : end]) for end in ends
        ]
        num_below = len([r for r in chunk_ratios if r < min_chunk_ratio])
        num_above = len([r for r in chunk_ratios if r > max_chunk_ratio])
        base_checks = {
            "too_few_words": len(words) < rules.min_words,
            "repeated_words": 100 * num_repeated
            > rules.max_repeat_percent * len(words),
        }
        band_checks = {
            "repetitive": ratio < min_ratio,
            "incompressible": ratio > max_ratio,
            "odd_chunks": num_below + num_above
            > rules.max_odd_chunk_share * len(chunk_ratios),
        }
        reason = next(
            (name for name, failed in (base_checks | band_checks).items() if failed),
            None,
        )
        return (
            len(words),
            len(b"".join(words).decode(errors="replace")),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            num_repeated,
            any(base_checks.values()),
            reason is None,
            any(band_checks.values()),
            reason,
            ratio,
            len(chunk_ratios),
            num_below,
            num_above,
        )

    return pa.array(list(map(evaluate_text, texts.to_pylist())), VERDICT_TYPE)


def _count_words_in_repeated_ngrams(words: list[bytes], ngram_size: int) -> int:
    ngrams = list(zip(*(words[start:] for start in range(ngram_size)), strict=False))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64, len(ngrams))
    return int(np.count_nonzero(np.convolve(counts > 1, np.ones(ngram_size, np.int64))))
