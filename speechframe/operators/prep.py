"""Training-set preparation: transcript cleaning, the character vocabulary,
label encoding and decoding, batching and padding.

The vocabulary is a table (``token, id``).  Where it is applied row by row it
becomes a literal map in the plan, after checking that it is a character
vocabulary of bounded size; everything else stays distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechframe.functions.text import clean_transcript

#: Word delimiter token, which stands for the space.
DELIMITER = "|"
#: Special tokens appended after the characters, in this order.
SPECIAL_TOKENS = ["<s>", "</s>", "<unk>", "<pad>"]
UNK, PAD = "<unk>", "<pad>"
#: Label value that marks padding in label arrays.
LABEL_PAD = -100


def characters(text: Column) -> Column:
    """The code points of ``text`` as an array of one-character strings."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def clean_transcripts(manifest: DataFrame, col: str = "sentence") -> DataFrame:
    """Delete the listed punctuation and quote characters; null stays null."""
    return manifest.withColumn(col, clean_transcript(F.col(col)))


def build_vocab(manifest: DataFrame, col: str = "sentence") -> DataFrame:
    """The character vocabulary of all cleaned, non-null sentences.

    Distinct code points plus the space, numbered from 0 in code-point order;
    the space is renamed to the delimiter ``|`` (a literal ``|`` is the same
    token), then ``<s>``, ``</s>``, ``<unk>``, ``<pad>`` take the next ids.
    The distinct set is aggregated with partial combining per partition; only
    the distinct characters (at most the Unicode repertoire) are numbered.
    Returns ``token, id``.
    """
    chars = (manifest.where(F.col(col).isNotNull())
             .select(F.explode(F.array_distinct(characters(clean_transcript(F.col(col))))).alias("c"))
             .select(F.when(F.col("c") == DELIMITER, F.lit(" ")).otherwise(F.col("c")).alias("c"))
             .unionByName(manifest.sparkSession.range(1).select(F.lit(" ").alias("c")))
             .distinct())
    specials = manifest.sparkSession.createDataFrame(
        [(t, i) for i, t in enumerate(SPECIAL_TOKENS)], "c string, _pos int").withColumn("_group", F.lit(1))
    ranked = chars.select("c", F.lit(0).alias("_pos"), F.lit(0).alias("_group")).unionByName(specials)
    # One row per distinct character: a single ordered window is small.
    return ranked.select(
        F.when((F.col("_group") == 0) & (F.col("c") == " "), F.lit(DELIMITER)).otherwise(F.col("c")).alias("token"),
        (F.row_number().over(Window.orderBy("_group", "_pos", "c")) - 1).cast("int").alias("id"))


def vocab_entries(vocab: DataFrame) -> list[tuple[str, int]]:
    """The vocabulary rows.  They become a literal in the plans that apply them;
    a character vocabulary has at most one row per Unicode character."""
    return [(r["token"], int(r["id"])) for r in vocab.select("token", "id").collect()]


def _map_literal(pairs) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,int>")
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


def token_to_id(vocab: DataFrame) -> Column:
    return _map_literal(vocab_entries(vocab))


def id_to_token(vocab: DataFrame) -> Column:
    entries = vocab_entries(vocab)
    if not entries:
        return F.create_map().cast("map<int,string>")
    return F.create_map(*[F.lit(x) for t, i in entries for x in (i, t)])


def encode_text(text: Column, vocab: DataFrame) -> Column:
    """Ids of the code points of ``text``: the space maps to ``|``, any
    character outside the vocabulary to ``<unk>``."""
    entries = dict(vocab_entries(vocab))
    lookup = _map_literal(list(entries.items()))
    unk = entries.get(UNK)
    delim = entries.get(DELIMITER)

    def one(c):
        key = F.when(c == " ", F.lit(DELIMITER)).otherwise(c)
        found = F.element_at(lookup, key) if entries else F.lit(None).cast("int")
        default = F.lit(unk).cast("int") if unk is not None else F.lit(None).cast("int")
        return F.coalesce(found, default) if delim is not None or unk is not None else found

    return F.transform(characters(text), one)


def encode_labels(manifest: DataFrame, vocab: DataFrame, col: str = "sentence") -> DataFrame:
    """``split, path, labels`` for each distinct row with a non-null sentence."""
    rows = manifest.where(F.col(col).isNotNull()).select("split", "path", col).distinct()
    return rows.select("split", "path", encode_text(clean_transcript(F.col(col)), vocab).alias("labels"))


def pad_to_split_max(labels: DataFrame, group: str = "split") -> DataFrame:
    """Right-pad every label array with -100 to the longest array of its group
    (the group maximum comes from a partial aggregate, not a group window)."""
    longest = labels.groupBy(group).agg(F.max(F.size("labels")).alias("_len"))
    return labels.join(longest, group).withColumn(
        "labels", F.concat("labels", F.array_repeat(F.lit(LABEL_PAD), F.col("_len") - F.size("labels")))
    ).drop("_len")


def labels_to_text(vocab: DataFrame, col: str = "labels") -> Column:
    """Text of a label array: -100 and ``<pad>`` dropped, repeats kept, ``|``
    to a space, other tokens as their text."""
    entries = dict(vocab_entries(vocab))
    to_token = id_to_token(vocab)
    pad = entries.get(PAD, LABEL_PAD)
    kept = F.filter(F.col(col), lambda x: (x != LABEL_PAD) & (x != F.lit(pad)))
    tokens = F.transform(kept, lambda x: F.element_at(to_token, x))
    return F.array_join(F.transform(tokens, lambda t: F.when(t == DELIMITER, " ").otherwise(t)), "")


def length_batches(examples: DataFrame, batch_size: int = 32, seed: int = 7135, n_buckets: int | None = None,
                   length_col: str = "n_samples") -> DataFrame:
    """Put examples of similar length in the same batch.

    Examples are spread over ``n_buckets`` buckets by a seeded hash (one bucket
    per roughly 64 batches when not given); within a bucket they are ranked by
    length (ties by key hash) and cut into consecutive runs of ``batch_size``.
    Each bucket is one window partition, so no task ever holds more than one
    bucket.  Returns the input columns plus ``batch_id``.
    """
    if n_buckets is None:
        n = examples.count()
        n_buckets = max(1, -(-n // (batch_size * 64)))
    key_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in examples.columns if c != length_col])
    b = examples.withColumn("_bucket", F.pmod(key_hash, F.lit(n_buckets))).withColumn("_h", key_hash)
    w = Window.partitionBy("_bucket").orderBy(length_col, "_h")
    b = b.withColumn("_rank", F.row_number().over(w) - 1)
    batch = F.col("_bucket") * F.lit(1 << 32) + F.floor(F.col("_rank") / F.lit(batch_size))
    return b.withColumn("batch_id", batch.cast("long")).drop("_bucket", "_h", "_rank")


def pad_batches(batched: DataFrame, audio_col: str = "samples", labels_col: str = "labels") -> DataFrame:
    """Pad each batch to its longest example: audio with zeros plus an
    attention mask of ones then zeros, labels with -100.  Batch maxima come
    from a ``groupBy`` joined back.
    Returns the input key columns with ``input_values, attention_mask, labels``."""
    longest = batched.groupBy("batch_id").agg(F.max(F.size(audio_col)).alias("_a"),
                                              F.max(F.size(labels_col)).alias("_t"))
    j = batched.join(longest, "batch_id")
    n_audio = F.size(audio_col)
    return j.select(
        *[c for c in batched.columns if c not in (audio_col, labels_col)],
        F.concat(F.col(audio_col), F.array_repeat(F.lit(0.0).cast("float"), F.col("_a") - n_audio)).alias("input_values"),
        F.concat(F.array_repeat(F.lit(1), n_audio), F.array_repeat(F.lit(0), F.col("_a") - n_audio)).alias("attention_mask"),
        F.concat(F.col(labels_col), F.array_repeat(F.lit(LABEL_PAD), F.col("_t") - F.size(labels_col))).alias("labels"),
    )
