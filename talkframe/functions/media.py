"""Column expressions naming a recording's audio file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def media_stem(recording: Column) -> Column:
    """Recording name up to the first '_T' (case-sensitive), or all of it."""
    return F.substring_index(recording, "_T", 1)


def media_name(recording: Column, copy_audio: Column) -> Column:
    """Audio file a recording references: '<stem>_A.wav' when audio is copied,
    else '<stem>_A.mp3'."""
    suffix = F.when(F.coalesce(copy_audio, F.lit(False)), "_A.wav").otherwise("_A.mp3")
    return F.concat(media_stem(recording), suffix)
