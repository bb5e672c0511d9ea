"""Utilities for half-open byte ranges within a text."""

from collections.abc import Iterable

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: bytes, spans: list[Span]) -> list[bytes]:
    """Return the segments of ``text`` before, between and after ``spans``, which must already be merged."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
