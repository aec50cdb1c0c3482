"""Analyses of built corpora: speaking rates, disfluencies, vocabulary,
turn taking and simultaneous speech.

Every function takes a SparkSession and the directory of input tables and
works on the sentence and word layers of the folders whose build succeeds.
Per-recording work (turn order, overlap chains, context windows) runs in
windows partitioned by the recording's file: one recording is at most one
transcript, so no window partition grows with the size of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkframe.functions.text import pause_seconds
from talkframe.functions.timing import FRAMES_PER_HOUR, FRAMES_PER_MINUTE
from talkframe.operators.graph import member_components
from talkframe.operators.tokens import SENTENCE_KEY
from talkframe.plans.corpus import Collection

FILE_KEY = ["folder", "file_name"]
SENTENCE_COLS = ["folder", "recording", "tier_pos", "anno_pos"]
OVERLAP_BIN_FRAMES = 1500
INTERVIEWER = "Interviewer"
PLAIN_CATEGORIES = ["-", "lengthening", "proper_name_abbreviation"]


def speech_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per minute of every speaker over its forward sentences with words."""
    s = Collection.shared(spark, tables_dir).sentences
    s = s.where((F.col("frame_start") < F.col("frame_end")) & (F.col("n_words") > 0))
    r = s.groupBy("folder", "speaker_id").agg(
        F.sum("n_words").cast("long").alias("words"),
        F.sum(F.col("frame_end") - F.col("frame_start")).cast("long").alias("frames"),
    )
    return r.withColumn(
        "words_per_minute", F.col("words") / (F.col("frames") / F.lit(float(FRAMES_PER_MINUTE)))
    )


def hesitation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hesitations and lengthenings per speaker."""
    w = Collection.shared(spark, tables_dir).words
    r = w.groupBy("folder", "speaker_id").agg(
        F.count("*").alias("n_words"),
        F.count_if(F.col("category") == "hesitation").alias("n_hesitation"),
        F.count_if(F.col("category") == "lengthening").alias("n_lengthening"),
    )
    return r.withColumn("hesitation_rate", F.col("n_hesitation") / F.col("n_words"))


def timed_pauses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pause note with the seconds written in it (null for dot pauses)."""
    w = Collection.shared(spark, tables_dir).words.where(F.col("category") == "pause")
    return w.select(
        *SENTENCE_COLS, "word_pos", "speaker_id", "form", pause_seconds(F.col("form")).alias("seconds")
    )


def longest_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sentences with most words in each built folder."""
    s = Collection.shared(spark, tables_dir).sentences
    order = [F.col("n_words").desc(), F.col("recording"), F.col("tier_pos"), F.col("anno_pos")]
    # Spark keeps the first ten of each task before the shuffle, so a large folder is no large window.
    t = s.withColumn("rank", F.row_number().over(Window.partitionBy("folder").orderBy(*order))).where("rank <= 10")
    return t.select(
        "folder",
        F.col("rank").cast("int").alias("rank"),
        "recording",
        "tier_pos",
        "anno_pos",
        "speaker_id",
        "n_words",
        "frame_start",
        "frame_end",
    )


def top_forms_per_speaker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each speaker's five most frequent plain word forms."""
    w = Collection.shared(spark, tables_dir).words.where(F.col("category").isin(PLAIN_CATEGORIES))
    counts = w.groupBy("folder", "speaker_id", "form").agg(F.count("*").alias("n"))
    order = Window.partitionBy("folder", "speaker_id").orderBy(F.col("n").desc(), "form")
    t = counts.withColumn("rank", F.row_number().over(order)).where("rank <= 5")
    return t.select("folder", "speaker_id", F.col("rank").cast("int").alias("rank"), "form", "n")


def speaker_talk_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences, words, frames and recordings of every speaker."""
    s = Collection.shared(spark, tables_dir).sentences
    return s.groupBy("folder", "speaker_id").agg(
        F.count("*").alias("n_sentences"),
        F.sum("n_words").cast("long").alias("n_words"),
        F.sum(F.greatest(F.col("frame_end") - F.col("frame_start"), F.lit(0))).cast("long").alias("frames"),
        F.count_distinct("recording").alias("n_recordings"),
    )


def _speakers_per_recording(c: Collection) -> DataFrame:
    return c.sentences.select("folder", "file_name", "recording", "speaker_id").distinct()


def speaker_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings in which two speakers of a folder both speak."""
    sp = _speakers_per_recording(Collection.shared(spark, tables_dir))
    a = sp.select(*FILE_KEY, F.col("speaker_id").alias("speaker_a"))
    b = sp.select(*FILE_KEY, F.col("speaker_id").alias("speaker_b"))
    pairs = a.join(b, FILE_KEY).where(F.col("speaker_a") < F.col("speaker_b"))
    return pairs.groupBy("folder", "speaker_a", "speaker_b").agg(F.count("*").alias("n_recordings"))


def category_by_speaker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per category of every speaker with the category's share."""
    w = Collection.shared(spark, tables_dir).words
    c = w.groupBy("folder", "speaker_id", "category").agg(F.count("*").alias("n_words"))
    total = F.sum("n_words").over(Window.partitionBy("folder", "speaker_id"))
    return c.withColumn("share", F.col("n_words") / total)


def category_by_recording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per category of every recording with the category's share."""
    w = Collection.shared(spark, tables_dir).words
    c = w.groupBy("folder", "recording", "category").agg(F.count("*").alias("n_words"))
    total = F.sum("n_words").over(Window.partitionBy("folder", "recording"))
    return c.withColumn("share", F.col("n_words") / total)


def form_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency list of word forms per folder with speaker and recording spread."""
    w = Collection.shared(spark, tables_dir).words
    pre = w.groupBy("folder", "form", "speaker_id", "recording").agg(F.count("*").alias("n"))
    return pre.groupBy("folder", "form").agg(
        F.sum("n").cast("long").alias("n_words"),
        F.count_distinct("speaker_id").alias("n_speakers"),
        F.count_distinct("recording").alias("n_recordings"),
    )


def form_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of adjacent form pairs within sentences."""
    forms, n = F.col("words.form"), F.greatest(F.size("words") - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice(forms, 1, n).alias("first"), F.slice(forms, 2, n).alias("second"))
    pairs = Collection.shared(spark, tables_dir).local_sentences.select("folder", F.inline(neighbours))
    return pairs.groupBy("folder", "first", "second").agg(F.count("*").alias("n"))


def word_collocations(words: DataFrame, reach: int = 5) -> DataFrame:
    """How often two forms stand at most ``reach`` words apart in a sentence, and their Dice score.

    Whichever is spoken first, the lesser form in code-point order comes first."""
    w = words.where(F.col("category").isin(PLAIN_CATEGORIES)).select(*SENTENCE_KEY, "word_pos", "form")
    following = Window.partitionBy(*SENTENCE_KEY).orderBy("word_pos").rangeBetween(1, reach)
    near = w.withColumn("others", F.collect_list("form").over(following)).select("form", F.explode("others").alias("other"))
    pairs = near.groupBy(F.least("form", "other").alias("first"), F.greatest("form", "other").alias("second"))
    n = w.groupBy("form").agg(F.count("*").alias("n"))
    dice = 2 * F.col("n_pair") / (F.col("n_first") + F.col("n_second"))
    return (
        pairs.agg(F.count("*").alias("n_pair"))
        .join(n.select(F.col("form").alias("first"), F.col("n").alias("n_first")), "first")
        .join(n.select(F.col("form").alias("second"), F.col("n").alias("n_second")), "second")
        .select("first", "second", "n_pair", "n_first", "n_second", dice.alias("dice"))
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word forms that keep company within five words, over all built folders."""
    return word_collocations(Collection.shared(spark, tables_dir).words)


def keyword_in_context_of(c: Collection, q: str) -> DataFrame:
    """Concordance of the word ``q`` (case-insensitive) with five words of
    context on each side, never crossing sentences."""
    key = ["folder", "file_name", "tier_pos", "anno_pos"]
    hits = c.words.where(F.lower("form") == F.lower(F.lit(q)))
    forms = c.local_sentences.select(*key, F.col("words.form").alias("forms"))
    at = F.col("word_pos")
    left = F.slice("forms", F.greatest(at - 4, F.lit(1)), F.least(at, F.lit(5)))
    return hits.join(forms, key).select(
        *SENTENCE_COLS,
        "word_pos",
        "speaker_id",
        "form",
        F.concat_ws(" ", left).alias("left"),
        F.concat_ws(" ", F.slice("forms", at + 2, F.lit(5))).alias("right"),
        "frame_start",
        "frame_end",
    )


def keyword_in_context(spark: SparkSession, tables_dir: str, q: str = "ehm") -> DataFrame:
    """Concordance of a search word across built folders."""
    return keyword_in_context_of(Collection.shared(spark, tables_dir), q)


def overlapping_pairs(sentences: DataFrame, bin_frames: int = OVERLAP_BIN_FRAMES) -> DataFrame:
    """Pairs of sentences of one recording by different speakers whose spans overlap.

    Of two overlapping sentences one covers the start of the other.  Each forward sentence is listed
    in the time bins that it covers, and pairs come from an equi-join with the bins of the starts.
    Bins double in width until a sentence covers at most two or three, so a wrong time that makes a
    sentence last for years costs no more rows than others."""
    s = sentences.where(F.col("frame_start") < F.col("frame_end")).select(
        *FILE_KEY, "recording", F.struct("tier_pos", "anno_pos", "speaker_id").alias("who"), "frame_start", "frame_end"
    )
    length = F.col("frame_end") - F.col("frame_start")
    s = s.withColumn("level", F.greatest(F.ceil(F.log2(length / bin_frames)), F.lit(0)).cast("int"))
    width = F.lit(bin_frames) * F.pow(F.lit(2.0), F.col("level"))
    first, last = F.floor(F.col("frame_start") / width), F.floor((F.col("frame_end") - 1) / width)
    covering = s.withColumn("bin", F.explode(F.sequence(first, last)))
    levels = s.select(*FILE_KEY, "level").distinct()
    starts = s.drop("level").join(levels, FILE_KEY).select(
        *FILE_KEY,
        "level",
        first.alias("bin"),
        F.col("who").alias("other"),
        F.col("frame_start").alias("other_start"),
        F.col("frame_end").alias("other_end"),
    )
    p = covering.join(starts, [*FILE_KEY, "level", "bin"]).where(
        (F.struct("frame_start", "who") < F.struct("other_start", "other"))
        & (F.col("other_start") < F.col("frame_end"))
        & (F.col("who.speaker_id") != F.col("other.speaker_id"))
    )
    a, b = F.least("who", "other"), F.greatest("who", "other")
    return p.select(
        "folder",
        "file_name",
        "recording",
        a["tier_pos"].alias("a_tier_pos"),
        a["anno_pos"].alias("a_anno_pos"),
        b["tier_pos"].alias("b_tier_pos"),
        b["anno_pos"].alias("b_anno_pos"),
        a["speaker_id"].alias("a_speaker"),
        b["speaker_id"].alias("b_speaker"),
        (F.least("frame_end", "other_end") - F.col("other_start")).alias("overlap"),
    )


def overlapping_speech(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simultaneous speech: overlapping sentence pairs of different speakers."""
    return overlapping_pairs(Collection.shared(spark, tables_dir).sentences).drop("file_name")


def speaker_overlap_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simultaneous speech per pair of speakers in each folder."""
    p = overlapping_pairs(Collection.shared(spark, tables_dir).sentences)
    return p.groupBy(
        "folder",
        F.least("a_speaker", "b_speaker").alias("speaker_a"),
        F.greatest("a_speaker", "b_speaker").alias("speaker_b"),
    ).agg(
        F.count("*").alias("n_pairs"),
        F.sum("overlap").cast("long").alias("frames"),
        F.count_distinct("recording").alias("n_recordings"),
    )


def _turns(c: Collection) -> DataFrame:
    """Each sentence with its successor in time within the recording."""
    order = Window.partitionBy(*FILE_KEY).orderBy("frame_start", "frame_end", "tier_pos", "anno_pos")
    s = c.sentences.select(*FILE_KEY, "speaker_id", "frame_start", "frame_end", "tier_pos", "anno_pos")
    return s.select(
        "folder",
        F.col("speaker_id").alias("from_speaker"),
        F.col("frame_end").alias("prev_end"),
        F.lead("speaker_id").over(order).alias("to_speaker"),
        F.lead("frame_start").over(order).alias("next_start"),
        F.lead("tier_pos").over(order).alias("_next_tier"),
    ).where(F.col("_next_tier").isNotNull())


def turn_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who speaks after whom, counted per folder."""
    t = _turns(Collection.shared(spark, tables_dir))
    return t.groupBy("folder", "from_speaker", "to_speaker").agg(F.count("*").alias("n"))


def turn_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silence and overlap at speaker changes, per folder."""
    t = _turns(Collection.shared(spark, tables_dir))
    t = t.where(~F.col("from_speaker").eqNullSafe(F.col("to_speaker")))
    gap = F.col("next_start") - F.col("prev_end")
    return t.groupBy("folder").agg(
        F.count("*").alias("n"),
        F.count_if(gap < 0).alias("n_overlap"),
        F.count_if(gap == 0).alias("n_touch"),
        F.count_if(gap > 0).alias("n_silence"),
        F.avg(gap).alias("mean_gap"),
        F.max(gap).cast("long").alias("max_gap"),
    )


def overlap_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chains of transitively overlapping sentences within each recording.

    Sorted by start, a sentence opens a new chain exactly when it starts at
    or after the latest end of every sentence before it."""
    s = Collection.shared(spark, tables_dir).sentences.where(F.col("frame_start") < F.col("frame_end"))
    order = Window.partitionBy(*FILE_KEY).orderBy("frame_start", "frame_end", "tier_pos", "anno_pos")
    reach = F.max("frame_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    s = s.withColumn("_new", F.when(reach.isNull() | (F.col("frame_start") >= reach), 1).otherwise(0))
    s = s.withColumn("_chain", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    chain = Window.partitionBy(*FILE_KEY, "_chain")
    first = F.min(F.struct("tier_pos", "anno_pos")).over(chain)
    return s.select(
        *SENTENCE_COLS,
        first["tier_pos"].alias("chain_tier_pos"),
        first["anno_pos"].alias("chain_anno_pos"),
        F.min("frame_start").over(chain).alias("chain_start"),
        F.max("frame_end").over(chain).alias("chain_end"),
        F.count("*").over(chain).alias("chain_size"),
    )


def speaker_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of speakers connected by speaking in shared recordings."""
    sp = _speakers_per_recording(Collection.shared(spark, tables_dir))
    comp = member_components(sp, ["folder"], "file_name", "speaker_id")
    return comp.select("folder", "speaker_id", F.col("label").alias("group_id"), F.col("size").alias("group_size"))


def demographic_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speakers, sentences and words by the sheet's gender value, per folder."""
    c = Collection.shared(spark, tables_dir)
    per_speaker = c.sentences.groupBy("folder", "speaker_id").agg(
        F.count("*").alias("n_sentences"), F.sum("n_words").cast("long").alias("n_words")
    )
    # Clean sheets name the column 'Gender', repaired ones 'gender'.
    column = F.when(F.col("raw_form"), "gender").otherwise("Gender")
    dim = c.speaker_dimension.join(c.sheet_validation.select("folder", "raw_form"), "folder").select(
        "folder", "speaker_id", F.element_at("attrs", column).alias("gender")
    )
    j = per_speaker.join(dim, ["folder", "speaker_id"], "left").withColumn(
        "gender", F.coalesce(F.col("gender"), F.lit(""))
    )
    return j.groupBy("folder", "gender").agg(
        F.count("*").alias("n_speakers"),
        F.sum("n_sentences").cast("long").alias("n_sentences"),
        F.sum("n_words").cast("long").alias("n_words"),
    )


def interviewer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each selected recording's words spoken by the interviewer."""
    c = Collection.shared(spark, tables_dir)
    per_file = c.sentences.groupBy(*FILE_KEY).agg(
        F.sum("n_words").alias("n_words"),
        F.sum(F.when(F.col("speaker_id") == INTERVIEWER, F.col("n_words")).otherwise(0)).alias("n_interviewer"),
    )
    r = c.timeline.select(*FILE_KEY, "recording").join(per_file, FILE_KEY, "left")
    n = F.coalesce(F.col("n_words"), F.lit(0)).cast("long")
    ni = F.coalesce(F.col("n_interviewer"), F.lit(0)).cast("long")
    return r.select(
        "folder",
        "recording",
        n.alias("n_words"),
        ni.alias("n_interviewer"),
        F.when(n > 0, ni / n).alias("share"),
    )


def approx_distinct_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size per built folder and over all folders ('*'); 0 without words."""
    c = Collection.shared(spark, tables_dir)
    w = c.words
    counted = w.groupBy("folder").agg(F.approx_count_distinct("form", 0.01).alias("distinct_forms"))
    per_folder = c.built_folders.select("folder").join(counted, "folder", "left").fillna(0, ["distinct_forms"])
    overall = w.agg(F.approx_count_distinct("form", 0.01).alias("distinct_forms")).select(
        F.lit("*").alias("folder"), "distinct_forms"
    )
    return per_folder.unionByName(overall).withColumn("distinct_forms", F.col("distinct_forms").cast("long"))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and upper quantiles of forward sentence durations per folder."""
    s = Collection.shared(spark, tables_dir).sentences.where(F.col("frame_start") < F.col("frame_end"))
    d = F.col("frame_end") - F.col("frame_start")
    q = s.groupBy("folder").agg(
        F.count("*").alias("n"),
        F.percentile_approx(d, [0.5, 0.9, 0.99], 10000).alias("_q"),
        F.max(d).cast("long").alias("max_frames"),
    )
    return q.select(
        "folder",
        "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
        "max_frames",
    )


def approx_frequent_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms making up at least a thousandth of all words of built folders.

    Counts are exact: a distributed aggregation with map-side combining holds
    one counter per distinct form and task and spills beyond memory."""
    w = Collection.shared(spark, tables_dir).words
    counts = w.groupBy("form").agg(F.count("*").alias("n_estimate"))
    total = w.count()
    return counts.where(F.col("n_estimate") * 1000 >= F.lit(total)).select("form", "n_estimate")


def folder_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every built corpus: recordings, sentences, words, speakers, hours."""
    c = Collection.shared(spark, tables_dir)
    recs = c.timeline.groupBy("folder").agg(
        F.count("*").alias("n_recordings"), F.sum("local_end").cast("long").alias("frames")
    )
    sents = c.sentences.groupBy("folder").agg(
        F.count("*").alias("n_sentences"), F.sum("n_words").cast("long").alias("n_words")
    )
    spk = c.speaker_dimension.groupBy("folder").agg(
        F.count("*").alias("n_speakers"), F.count_if("placeholder").alias("n_placeholders")
    )
    built = c.built_folders.select("folder")
    out = built.join(recs, "folder", "left").join(sents, "folder", "left").join(spk, "folder", "left")
    z = F.lit(0).cast("long")
    frames = F.coalesce(F.col("frames"), z)
    return out.select(
        "folder",
        F.coalesce(F.col("n_recordings"), z).alias("n_recordings"),
        F.coalesce(F.col("n_sentences"), z).alias("n_sentences"),
        F.coalesce(F.col("n_words"), z).alias("n_words"),
        F.coalesce(F.col("n_speakers"), z).alias("n_speakers"),
        F.coalesce(F.col("n_placeholders"), z).alias("n_placeholders"),
        frames.alias("frames"),
        (frames / F.lit(float(FRAMES_PER_HOUR))).alias("hours"),
    )


def extent_overlaps(recordings: DataFrame) -> DataFrame:
    """Pairs of consecutive recordings (by recording_id within a folder) where
    the earlier one's frame_end exceeds the later one's frame_start; overlap is
    the number of frames the two extents share.  An equi-join on
    recording_id + 1 pairs them, so no window spans a whole folder."""
    a = recordings.select(
        "folder",
        (F.col("recording_id") + 1).alias("_next_id"),
        "recording",
        F.col("frame_start").alias("_a_start"),
        "frame_end",
    )
    b = recordings.select(
        "folder",
        F.col("recording_id").alias("_next_id"),
        F.col("recording").alias("next_recording"),
        F.col("frame_start").alias("next_frame_start"),
        F.col("frame_end").alias("_b_end"),
    )
    p = a.join(b, ["folder", "_next_id"]).where(F.col("frame_end") > F.col("next_frame_start"))
    overlap = F.least("frame_end", "_b_end") - F.greatest("_a_start", "next_frame_start")
    return p.select(
        "folder",
        "recording",
        "next_recording",
        "frame_end",
        "next_frame_start",
        overlap.cast("long").alias("overlap"),
    ).where("overlap > 0")


def recording_extent_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings whose frame extent reaches into the next recording's extent.

    Recordings sit one after another on their folder's shared timeline, but a
    recording's extent comes from its sentences and words: negative slot times
    start it before its offset, and words may end after their sentence.  One
    row per such pair of consecutive recordings of a built folder."""
    return extent_overlaps(Collection.shared(spark, tables_dir).recordings)
