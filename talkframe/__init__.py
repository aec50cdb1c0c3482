"""talkframe: time-aligned speech transcripts to corpus tables on Apache Spark.

Reads annotation XML transcripts, speaker spreadsheets, audio listings and
corpus metadata as landed tables, and builds per-folder corpora of
recordings, sentences, words and speakers on one shared timeline.
"""
