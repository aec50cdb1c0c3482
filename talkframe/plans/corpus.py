"""The corpus build of a collection, as a graph of DataFrames.

``Collection`` reads the landed tables of one collection directory and exposes
every intermediate table of a corpus build as a lazily built DataFrame.  The
expensive step, parsing the current transcripts, is materialised once; every
other table is a plan on top of it, so a query that needs only a few of them
pays only for those.

Data layout, and why it scales:

* Current versions are chosen by an aggregate on (folder, file_name) that
  reads no XML; documents are fetched by file and row.  Parsing is narrow and the parsed table is checkpointed once.  Explodes and
  per-row rules run on it without a shuffle, word spans included; for the
  per-file window over sentences (character offsets) it is dealt out by file once.  The resulting
  sentence and word layers are checkpointed for later queries.
* Folder-wide running numbers (file positions for the file limit, recording
  ids, frame and character offsets) use :func:`running_totals`, a two-level
  prefix sum over range-partitioned blocks, so one huge folder is spread over
  many tasks instead of one window partition.
* Joins against folder- or file-level tables (requests, build status,
  timeline) join a small side; adaptive execution broadcasts it when its
  measured size allows and splits skewed partitions otherwise.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkframe.functions.media import media_name, media_stem
from talkframe.functions.speakers import speaker_id
from talkframe.operators.prefix import dense_positions, running_totals
from talkframe.operators.tokens import SENTENCE_KEY, classify_tokens, word_arrays, word_spans
from talkframe.operators.utterances import (
    frame_spans,
    nonblank_utterances,
    resolve_times,
    tier_annotations,
    tiers,
)
from talkframe.session import materialize
from talkframe.sources import meta as meta_src
from talkframe.sources import sheets as sheet_src
from talkframe.sources.requests import latest_requests
from talkframe.sources.tables import (
    AUDIO_FILES,
    BUILD_REQUESTS,
    CORPUS_META,
    SPEAKER_SHEETS,
    TRANSCRIPTS,
    read_table,
)
from talkframe.sources.transcripts import (
    delivered_rows,
    is_transcript_name,
    latest_rows,
    parse_transcripts,
    recording_name,
    with_xml,
)

FILE_KEY = ["folder", "file_name"]
#: What numbered words tell about their sentence.
OF_SENTENCE = ("sentence_id", "word_offset", "sentence_start", "sentence_end")
_SHARED: dict[tuple, tuple[tuple, Collection]] = {}
BUILT = "built"
FAILED = "failed"


def _input_state(spark: SparkSession, tables_dir: str) -> tuple:
    """Number and combined hash of the names, sizes and times of all input files.

    Only the file listing is read.  A table that is absent has no files (queries
    that need it fail when they read it)."""
    files = spark.createDataFrame([], "path string, modificationTime timestamp, length long")
    for name in (TRANSCRIPTS, SPEAKER_SHEETS, AUDIO_FILES, CORPUS_META, BUILD_REQUESTS):
        try:
            table = spark.read.format("binaryFile").load(f"{tables_dir.rstrip('/')}/{name}.parquet")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                continue
            raise
        files = files.unionByName(table.select(files.columns))
    marks = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(marks)).first())


class Collection:
    """All tables of a corpus build over the input tables in ``tables_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        folders: DataFrame | None = None,
        request_rows: DataFrame | None = None,
    ):
        """``folders`` (a DataFrame with a folder column), when given, limits
        builds to those folders; ``request_rows`` replaces the landed build
        requests (for requests that arrive as a stream)."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.folders = folders
        self.request_rows = request_rows

    @classmethod
    def shared(cls, spark: SparkSession, tables_dir: str) -> Collection:
        """The one Collection of this application over the current files of
        ``tables_dir``.

        Queries of one application share its materialised tables (parsed
        transcripts, folder status, build scope, timeline, speaker table), so
        each is computed once.  A new or replaced input file gives a new
        Collection, which takes the place of the old one."""
        key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
        state = _input_state(spark, tables_dir)
        if key not in _SHARED or _SHARED[key][0] != state:
            _SHARED[key] = (state, cls(spark, tables_dir))
        return _SHARED[key][1]

    # ------------------------------------------------------------------ inputs
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def transcripts(self) -> DataFrame:
        return self.table(TRANSCRIPTS)

    @cached_property
    def deliveries(self) -> DataFrame:
        """The transcript rows that count, without their XML."""
        return delivered_rows(self.transcripts)

    @cached_property
    def requests(self) -> DataFrame:
        """The request each folder's next build applies."""
        rows = self.request_rows if self.request_rows is not None else self.table(BUILD_REQUESTS)
        latest = latest_requests(rows)
        if self.folders is not None:
            latest = latest.join(self.folders.select("folder"), "folder", "left_semi")
        return latest

    # -------------------------------------------------------- file selection
    @cached_property
    def transcript_names(self) -> DataFrame:
        """Current '.xml' file names per folder, read without the XML column."""
        names = (
            self.deliveries.select("folder", "file_name")
            .where(is_transcript_name(F.col("file_name")))
            .distinct()
        )
        return names.withColumn("recording", recording_name(F.col("file_name")))

    @cached_property
    def positioned_names(self) -> DataFrame:
        """Current '.xml' names with pos (name order within the folder) and group_size.

        Materialised: the selection, readiness checks and media tables use it."""
        return materialize(dense_positions(self.transcript_names, ["folder"], ["file_name"]))

    def select_files(self, limits: DataFrame) -> DataFrame:
        """Files kept by a file limit given per folder as ``limits(folder, file_limit)``:
        a Python-style slice of the name-sorted list."""
        n = F.col("file_limit")
        keep = (
            n.isNull()
            | ((n >= 0) & (F.col("pos") < n))
            | ((n < 0) & (F.col("pos") < F.col("group_size") + n))
        )
        return self.positioned_names.join(limits, "folder", "left").where(keep)

    @cached_property
    def selection(self) -> DataFrame:
        """Files each folder's build covers (folder, file_name, recording, pos)."""
        limits = self.requests.select("folder", "file_limit")
        return self.select_files(limits).select(
            "folder", "file_name", "recording", F.col("pos").cast("int").alias("pos")
        )

    # ----------------------------------------------------------------- parsing
    @cached_property
    def current_rows(self) -> DataFrame:
        """Where the current version of every '.xml' file is stored (materialised, without XML)."""
        latest = latest_rows(self.deliveries).where(is_transcript_name(F.col("file_name"))).drop("versions")
        return materialize(latest.withColumn("recording", recording_name(F.col("file_name"))))

    def _parsed(self, kept: str) -> DataFrame:
        built = self.selection.join(self.requests.select("folder"), "folder", "left_semi")
        picked = self.current_rows.join(built.select(*FILE_KEY), FILE_KEY, kept)
        return materialize(parse_transcripts(with_xml(picked, self.transcripts)))

    @cached_property
    def selected_parsed(self) -> DataFrame:
        """The files that builds cover, parsed and validated (materialised)."""
        return self._parsed("left_semi")

    @cached_property
    def parsed(self) -> DataFrame:
        """All current '.xml' transcripts parsed and validated; builds don't need the further ones."""
        return self.selected_parsed.unionByName(self._parsed("left_anti"))

    @cached_property
    def file_status(self) -> DataFrame:
        return self.parsed.select("folder", "file_name", "recording", "landed_at", "status", "reason")

    @cached_property
    def valid_parsed(self) -> DataFrame:
        return self.parsed.where(F.col("status") == "valid")

    # ------------------------------------------------------------------ sheets
    @cached_property
    def sheet_forms(self) -> DataFrame:
        latest = sheet_src.latest_sheets(self.table(SPEAKER_SHEETS))
        return sheet_src.sheet_forms(latest, self.requests)

    @cached_property
    def sheet_records(self) -> DataFrame:
        """Parsed records of every folder's latest sheet (materialised: headers,
        bodies, validation and checks all start from it)."""
        return materialize(sheet_src.sheet_records(self.sheet_forms))

    @cached_property
    def sheet_headers(self) -> DataFrame:
        return sheet_src.clean_headers(self.sheet_records, self.sheet_forms)

    @cached_property
    def sheet_body(self) -> DataFrame:
        return sheet_src.sheet_body(self.sheet_records, self.sheet_forms, self.sheet_headers)

    @cached_property
    def sheet_validation(self) -> DataFrame:
        return materialize(sheet_src.sheet_validation(self.sheet_forms, self.sheet_headers, self.sheet_body))

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """Person rows of valid sheets, with their canonical speaker_id."""
        rows = sheet_src.sheet_rows(self.sheet_body, self.sheet_validation)
        return rows.withColumn("speaker_id", speaker_id(F.col("person_id")))

    @cached_property
    def sheet_columns(self) -> DataFrame:
        """Per folder with a valid sheet, its column names other than person_id."""
        raw = F.array(*[F.lit(c) for c in sheet_src.RAW_COLUMNS[1:]])
        clean = F.filter(F.col("header"), lambda c: c != sheet_src.PERSON_ID)
        return self.sheet_validation.where(F.col("status") == "valid").select(
            "folder", F.when(F.col("raw_form"), raw).otherwise(clean).alias("columns")
        )

    # -------------------------------------------------------------------- meta
    @cached_property
    def meta(self) -> DataFrame:
        return self.table(CORPUS_META)

    @cached_property
    def meta_validation(self) -> DataFrame:
        return meta_src.meta_validation(self.meta)

    # ------------------------------------------------------------ build status
    @cached_property
    def control(self) -> DataFrame:
        """Folder status, materialised: one small row per requested folder that
        every layer of a build refers to."""
        return materialize(self.folder_status)

    @cached_property
    def folder_status(self) -> DataFrame:
        """Per requested folder: status 'built' or 'failed' and the first reason."""
        sel = self.selection.join(self.selected_parsed.select(*FILE_KEY, "status"), FILE_KEY, "left")
        files = sel.groupBy("folder").agg(
            F.count_if(F.col("status") != "valid").alias("n_invalid_files")
        )
        sheet = self.sheet_validation.select("folder", F.col("status").alias("sheet_status"))
        meta = self.meta_validation.select("folder", F.col("status").alias("meta_status"))
        req = self.requests.select("folder", "request_id", "copy_audio", "clean_csv", "file_limit")
        s = req.join(files, "folder", "left").join(sheet, "folder", "left").join(meta, "folder", "left")
        reason = (
            F.when(F.coalesce(F.col("n_invalid_files"), F.lit(0)) > 0, "invalid_transcript")
            .when(F.col("sheet_status").isNull(), "missing_sheet")
            .when(F.col("sheet_status") != "valid", "invalid_sheet")
            .when(F.col("meta_status").isNull(), "missing_meta")
            .when(F.col("meta_status") != "valid", "invalid_meta")
        )
        return s.select(
            "folder",
            "request_id",
            "copy_audio",
            "clean_csv",
            "file_limit",
            F.when(reason.isNull(), BUILT).otherwise(FAILED).alias("status"),
            reason.alias("reason"),
        )

    @cached_property
    def built_folders(self) -> DataFrame:
        return self.control.where(F.col("status") == BUILT).select("folder", "copy_audio")

    @cached_property
    def scope(self) -> DataFrame:
        """Selected files of built folders (materialised, one row per file)."""
        return materialize(self.selection.join(self.built_folders.select("folder"), "folder", "left_semi"))

    @cached_property
    def scoped_parsed(self) -> DataFrame:
        return self.selected_parsed.join(self.scope.select(*FILE_KEY), FILE_KEY, "left_semi")

    # --------------------------------------------------------------- sentences
    @cached_property
    def scoped_tiers(self) -> DataFrame:
        return tiers(self.scoped_parsed)

    @cached_property
    def local_sentences(self) -> DataFrame:
        """Sentences of the build scope with local frame spans, word arrays,
        word count, characters and characters of earlier sentences.

        Materialised: the timeline, the sentence layer and the word layer all
        start from it."""
        return materialize(recording_sentences(self.scoped_parsed))

    @cached_property
    def timeline(self) -> DataFrame:
        """One row per selected recording of a built folder: recording_id,
        local_end, offset (frames), char_offset, char_len, and the sentences and
        words of earlier recordings (sentence_offset, word_offset)."""
        per_file = self.local_sentences.groupBy(*FILE_KEY).agg(
            F.max("local_end").alias("local_end"),
            F.sum("char_len").alias("char_len"),
            F.count("*").alias("n_sentences"),
            F.sum("n_words").alias("n_words"),
        )
        recs = self.scope.select(*FILE_KEY, "recording").join(per_file, FILE_KEY, "left")
        recs = recs.select(
            *FILE_KEY,
            "recording",
            F.coalesce(F.col("local_end"), F.lit(0)).cast("long").alias("local_end"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("char_len", "n_sentences", "n_words")],
        )
        t = running_totals(
            recs,
            ["folder"],
            ["recording"],
            {
                "frames": F.col("local_end"),
                "chars": F.col("char_len"),
                "sentences": F.col("n_sentences"),
                "words": F.col("n_words"),
                "n": F.lit(1).cast("long"),
            },
        )
        return materialize(t.select(
            *FILE_KEY,
            "recording",
            (F.col("n_before") + 1).alias("recording_id"),
            "local_end",
            F.col("frames_before").alias("offset"),
            F.col("frames_total").alias("corpus_frames"),
            F.col("chars_before").alias("char_offset"),
            "char_len",
            F.col("sentences_before").alias("sentence_offset"),
            F.col("words_before").alias("word_offset"),
        ))

    @cached_property
    def numbered_sentences(self) -> DataFrame:
        """The sentence layer with sentence_id, which numbers a folder's sentences 1, 2, ..."""
        return placed_sentences(self.local_sentences, self.timeline, numbered=True)

    @cached_property
    def sentences(self) -> DataFrame:
        """The sentence layer with shared-timeline frames and character ranges."""
        return placed_sentences(self.local_sentences, self.timeline)

    @cached_property
    def numbered_words(self) -> DataFrame:
        """The word layer with sentence_id, word_offset, the folder's words before the sentence, and the sentence's
        own frames as sentence_start and sentence_end (materialised).

        A sentence's place is joined before its words are unpacked, so words are never shuffled."""
        return materialize(placed_words(self.local_sentences, self.timeline, numbered=True))

    @cached_property
    def words(self) -> DataFrame:
        """The word layer: form, category, frames and characters of every word."""
        return self.numbered_words.drop(*OF_SENTENCE)

    @cached_property
    def recordings(self) -> DataFrame:
        """The recording layer: id, media, frame and character extents."""
        return recording_table(self.timeline, self.sentences, self.built_folders)

    # ---------------------------------------------------------------- speakers
    @cached_property
    def built_sheet_rows(self) -> DataFrame:
        return self.sheet_rows.join(self.built_folders.select("folder"), "folder", "left_semi")

    @cached_property
    def dedup_speakers(self) -> DataFrame:
        """First sheet row of each canonical speaker id of a built folder."""
        first = self.built_sheet_rows.groupBy("folder", "speaker_id").agg(
            F.min_by(F.struct("row_pos", "person_id", "columns", "values"), F.col("row_pos")).alias("r")
        )
        return first.select("folder", "speaker_id", "r.row_pos", "r.person_id", "r.columns", "r.values")

    @cached_property
    def tier_speakers(self) -> DataFrame:
        """Distinct (folder, recording, speaker_id) over all tiers of the scope."""
        return (
            self.scoped_tiers.where(F.col("speaker_id").isNotNull())
            .select("folder", "recording", "speaker_id")
            .distinct()
        )

    @cached_property
    def unlisted_speakers(self) -> DataFrame:
        """Tier speakers with no row in their folder's sheet."""
        listed = self.dedup_speakers.select("folder", "speaker_id")
        return (
            self.tier_speakers.join(listed, ["folder", "speaker_id"], "left_anti")
            .groupBy("folder", "speaker_id")
            .agg(F.count("*").alias("n_recordings"))
        )

    @cached_property
    def speaker_dimension(self) -> DataFrame:
        """Every sheet speaker plus a blank placeholder per unlisted tier speaker."""
        listed = self.dedup_speakers.select(
            "folder",
            "speaker_id",
            "person_id",
            "columns",
            "values",
            F.lit(False).alias("placeholder"),
        )
        blanks = self.unlisted_speakers.join(self.sheet_columns, "folder").select(
            "folder",
            "speaker_id",
            F.col("speaker_id").alias("person_id"),
            "columns",
            F.transform("columns", lambda c: F.lit("")).alias("values"),
            F.lit(True).alias("placeholder"),
        )
        d = listed.unionByName(blanks)
        return materialize(d.select(
            "folder",
            "speaker_id",
            "person_id",
            F.map_from_arrays("columns", "values").alias("attrs"),
            "columns",
            "values",
            "placeholder",
        ))

    # ------------------------------------------------------------------- media
    @cached_property
    def audio_files(self) -> DataFrame:
        return self.table(AUDIO_FILES)

    @cached_property
    def audio_by_name(self) -> DataFrame:
        """(folder, media, path, bytes): of several files with one name, that with the least path."""
        named = self.audio_files.groupBy("folder", F.col("file_name").alias("media"))
        found = named.agg(F.min(F.struct("path", F.col("length").alias("bytes"))).alias("_a"))
        return found.select("folder", "media", "_a.path", "_a.bytes")

    @cached_property
    def media_names(self) -> DataFrame:
        """Audio name of every current '.xml' transcript under its folder's option."""
        req = self.requests.select("folder", "copy_audio")
        n = self.transcript_names.join(req, "folder", "left")
        return n.select(
            "folder",
            "file_name",
            "recording",
            media_stem(F.col("recording")).alias("stem"),
            media_name(F.col("recording"), F.col("copy_audio")).alias("media"),
        )

    @cached_property
    def media_manifest(self) -> DataFrame:
        """Selected recordings of requested folders matched to the audio present."""
        sel = self.selection.join(self.requests.select("folder", "copy_audio"), "folder")
        m = sel.join(self.media_names.select(*FILE_KEY, "media"), FILE_KEY)
        m = m.join(self.audio_by_name, ["folder", "media"], "left")
        present = F.col("path").isNotNull()
        return m.select(
            "folder",
            "file_name",
            "recording",
            "media",
            present.alias("present"),
            "bytes",
            (present & F.coalesce(F.col("copy_audio"), F.lit(False))).alias("copy"),
            "path",
        )


def recording_table(timeline: DataFrame, sentences: DataFrame, built_folders: DataFrame) -> DataFrame:
    """Recordings with id, media name, frame extent (least and greatest of
    their sentences' frames, or the offset when empty) and character range."""
    ext = sentences.groupBy(*FILE_KEY).agg(
        F.least(F.min("frame_start"), F.min("frame_end")).alias("_lo"),
        F.greatest(F.max("frame_start"), F.max("frame_end")).alias("_hi"),
    )
    r = timeline.join(ext, FILE_KEY, "left").join(built_folders, "folder")
    media = media_name(F.col("recording"), F.col("copy_audio"))
    return r.select(
        "folder",
        "file_name",
        "recording",
        "recording_id",
        media.alias("media"),
        F.to_json(F.create_map(F.lit("audio"), media)).alias("media_json"),
        F.coalesce(F.col("_lo"), F.col("offset")).alias("frame_start"),
        F.coalesce(F.col("_hi"), F.col("offset")).alias("frame_end"),
        F.col("char_offset").alias("char_start"),
        (F.col("char_offset") + F.col("char_len")).alias("char_end"),
        "local_end",
        "offset",
    )


def recording_sentences(parsed: DataFrame) -> DataFrame:
    """The sentences of parsed transcripts, placed relative to their recording: frames, word arrays,
    characters, and the characters, words and sentences before them.

    Recordings are dealt out while still packed, so sentences with their words needn't be moved."""
    packed = parsed.select(*FILE_KEY, "recording", F.struct("doc.tiers").alias("doc")).repartition(*FILE_KEY)
    spans = frame_spans(resolve_times(nonblank_utterances(tier_annotations(packed))))
    s = word_arrays(spans)
    s = s.withColumn("n_words", F.size("words").cast("long")).withColumn(
        "char_len",
        F.aggregate("words", F.lit(0).cast("long"), lambda acc, w: acc + F.length(w["form"]) + 1),
    )
    earlier = (
        Window.partitionBy(*FILE_KEY)
        .orderBy("tier_pos", "anno_pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = {"char_before": F.sum("char_len"), "word_before": F.sum("n_words"), "sentence_before": F.count("*")}
    return s.withColumns({name: F.coalesce(total.over(earlier), F.lit(0)) for name, total in before.items()})


def _placed(sentences: DataFrame, timeline: DataFrame, numbered: bool) -> DataFrame:
    """Sentences with the offsets of their recording and, if ``numbered``, sentence_id and word_offset in the folder."""
    t = timeline.select(*FILE_KEY, "offset", "char_offset", *(["sentence_offset", "word_offset"] if numbered else []))
    s = sentences.join(t, FILE_KEY)
    if not numbered:
        return s
    return s.withColumns(
        {
            "sentence_id": F.col("sentence_offset") + F.col("sentence_before") + 1,
            "word_offset": F.col("word_offset") + F.col("word_before"),
        }
    )


def placed_sentences(sentences: DataFrame, timeline: DataFrame, numbered: bool = False) -> DataFrame:
    """:func:`recording_sentences` on the shared timeline and character axis, with sentence_id if ``numbered``."""
    s = _placed(sentences, timeline, numbered)
    start = F.col("char_offset") + F.col("char_before")
    return s.select(
        "folder",
        "file_name",
        "recording",
        "tier_pos",
        "anno_pos",
        "tier_id",
        "speaker_id",
        F.col("text").alias("original"),
        "start_ms",
        "end_ms",
        "local_start",
        "local_end",
        (F.col("local_start") + F.col("offset")).alias("frame_start"),
        (F.col("local_end") + F.col("offset")).alias("frame_end"),
        "n_words",
        start.alias("char_start"),
        (start + F.col("char_len")).alias("char_end"),
        *(["sentence_id"] if numbered else []),
    )


def placed_words(sentences: DataFrame, timeline: DataFrame, numbered: bool = False) -> DataFrame:
    """The words of :func:`recording_sentences` on the shared timeline and character axis; if ``numbered``, with
    sentence_id, word_offset, the words of the folder before the sentence, and the sentence's frames."""
    s = _placed(sentences.withColumnRenamed("char_before", "sentence_char_before"), timeline, numbered)
    if numbered:
        s = s.withColumns({f"sentence_{edge}": F.col(f"local_{edge}") + F.col("offset") for edge in ("start", "end")})
    carry = ("speaker_id", "offset", "char_offset", "sentence_char_before")
    w = classify_tokens(word_spans(s, carry=(*carry, *(OF_SENTENCE if numbered else ()))))
    start = F.col("char_offset") + F.col("sentence_char_before") + F.col("char_before")
    return w.select(
        *SENTENCE_KEY,
        "word_pos",
        "token_pos",
        "token",
        "form",
        "category",
        "speaker_id",
        (F.col("local_start") + F.col("offset")).alias("frame_start"),
        (F.col("local_end") + F.col("offset")).alias("frame_end"),
        start.alias("char_start"),
        (start + F.col("char_len")).alias("char_end"),
        *(OF_SENTENCE if numbered else ()),
    )
