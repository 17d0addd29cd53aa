"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Numbers, units and names become typed placeholders, so that a question and its re-parameterised copy share
one template. A second template leaves names as they are, since they can't be told in texts of another case. Windows of template words are hashed and joined; what filled the placeholders is then compared:
where the question repeats a value, the copy has to repeat its own, or else windows with that value don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.frames import cut, small_or_shuffled

#: Units of measure that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hrs ms day days week weeks month months "
    "year years hour hours minute minutes second seconds metre metres meter meters mile miles litre litres liter "
    "liters gram grams euro euros dollar dollars cent cents percent degree degrees mph kph w kw v a hz gb mb kb"
).split()
#: Shorter items are phrases that any text may hold.
LEAST_WORDS = 3
#: Placeholders keep what they replaced: a mark, the type, then the value. Separators inside a number become joints.
_MARK, _JOINT = "§", "_"


def _marked(text: Column, first: str = "n") -> Column:
    """Lower-case text in which every slot is one word that starts with the mark and its type.

    Types are d for numbers, u for units, n for names and `first` for capitalised words that start a sentence.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{_MARK}{_JOINT}]", " ")
    text = F.regexp_replace(text, "(?<=[0-9])[.,](?=[0-9])", _JOINT)
    text = F.regexp_replace(text, rf"(?i)(?<=[0-9]) ?({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f" {_MARK}u$1")
    # A capital inside a sentence starts a name; a word in capitals throughout does not.
    if first != "n":
        text = F.regexp_replace(text, r"(?<=[^\s.!?:;] )(\p{Lu}\p{Ll}+)(?!\p{L})", f"{_MARK}n$1")
    text = F.regexp_replace(text, rf"(?<![\p{{L}}\p{{N}}{_MARK}])(\p{{Lu}}\p{{Ll}}+)(?!\p{{L}})", f"{_MARK}{first}$1")
    text = F.regexp_replace(text, f"([0-9][0-9{_JOINT}]*)", f" {_MARK}d$1 ")
    return F.lower(text)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, rf"[^\p{{L}}\p{{N}}{_MARK}{_JOINT}]+"), lambda w: w != "")


def _without_names(marked: Column) -> Column:
    """Names as plain words, so that their case doesn't matter."""
    return F.regexp_replace(marked, f"{_MARK}[ns]", "")


def _template(marked: Column) -> Column:
    """The words with bare placeholders; words that start a sentence count as names."""
    return _words(F.regexp_replace(F.regexp_replace(marked, f"{_MARK}s", f"{_MARK}n"), rf"{_MARK}(.)[\p{{L}}\p{{N}}{_JOINT}]*", f"{_MARK}$1"))


def _with_subjects(words: Column) -> Column:
    """Turn first words of sentences into names if the item has them as names elsewhere, or repeats them as subjects."""

    def is_name(w: Column) -> Column:
        bare = F.substring(w, 3, 1_000)
        repeated = (F.size(F.filter(words, lambda v: v == w)) > 1) & ~F.array_contains(words, bare)
        return w.startswith(f"{_MARK}s") & (F.array_contains(words, F.concat(F.lit(f"{_MARK}n"), bare)) | repeated)

    return F.transform(words, lambda w: F.when(is_name(w), F.concat(F.lit(f"{_MARK}n"), F.substring(w, 3, 1_000))).otherwise(w))


def _windows(words: Column, length: int) -> Column:
    """A hash for every run of `length` words."""

    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) >= length, F.sequence(F.lit(0), F.size(w) - length)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(length))))

    return F.get(F.transform(F.array(words), hashes), F.lit(0))


def _forms(marked: Column, lengths: list[int], literal: int) -> Column:
    """For each length the windows with placeholders for names, those without, and those without any placeholder.

    The last are only needed by texts where a window may have fewer than `literal` words besides its placeholders.
    """

    def forms(m: Column) -> Column:
        plain = _without_names(m)
        slots = F.size(F.split(plain, _MARK)) - 1
        bare = lambda n: F.when(slots > n - literal, _windows(_words(_bare(m)), n)).otherwise(F.array().cast("array<bigint>"))
        return F.array(*(w for n in lengths for w in (_windows(_template(m), n), _windows(_template(plain), n), bare(n))))

    return F.get(F.transform(F.array(marked), forms), F.lit(0))


def _bare(marked: Column) -> Column:
    """The text without marks."""
    return F.regexp_replace(marked, f"{_MARK}.", "")


def _slots(marked_words: Column, start: Column, length: Column) -> Column:
    """What fills the placeholders of a window."""
    return F.filter(F.slice(marked_words, start + 1, length), lambda w: w.startswith(_MARK))


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    share: float = 0.5,
    least_words: int = LEAST_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return doc_id, item_id, windows and share for each document that holds at least `share` of an item's windows.

    Windows that are mostly placeholders have to match word for word. Items of fewer than `window` words are one window
    of their whole length; null texts and items of fewer than `least_words` words take no part (1 leaves out none but empty ones). Rows that repeat an id count
    as one document or item. A null id is reported like any other.
    """
    literal = window - window // 2
    items = benchmark.select("item_id", _marked(F.col("text"), "s").alias("text")).withColumn("words", _words(F.col("text")))
    items = items.where(F.size("words") >= max(1, least_words)).withColumn("length", F.least(F.size("words"), F.lit(window)))
    lengths = sorted({window, *(r["length"] for r in items.select("length").distinct().collect())})
    length = F.get(F.array(*map(F.lit, lengths)), F.floor(F.col("form") / 3).cast("int"))
    kind = F.col("form") % 3
    items = items.withColumn("marked", F.array(_with_subjects(F.col("words")), _words(_without_names(F.col("text"))), _words(_bare(F.col("text")))))
    asked = items.select("item_id", "length", "marked", F.posexplode(_forms(F.col("text"), lengths, literal)).alias("form", "windows"))
    asked = asked.where(F.col("length") == length).select("item_id", "form", "marked", F.posexplode("windows").alias("at", "window"))
    slots = lambda k: _slots(F.get("marked", k), F.col("at"), length)
    free = lambda k: F.size(F.filter(slots(k), lambda w: ~w.startswith(f"{_MARK}s")))
    told = F.when(kind == 2, free(F.lit(1)) > length - literal).otherwise(free(kind) <= length - literal)
    asked = cut(asked.where(told).select("item_id", "form", "at", "window", slots(kind).alias("slots")).distinct())
    # Windows without placeholders only count together with the others that leave names as they are.
    sets = F.explode(F.when(kind == 0, F.array(F.lit(0))).when(kind == 1, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(2)))).alias("set")
    sizes = asked.select("item_id", "at", sets).groupBy("item_id", "set").agg(F.countDistinct("at").alias("all"))

    # Texts are known by their hash until the few with a shared window are read again.
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).withColumn("key", F.xxhash64("text"))
    hits = cut(
        texts.select("key", F.posexplode(_forms(_marked(F.col("text")), lengths, literal)).alias("form", "windows"))
        .select("key", "form", F.posexplode("windows").alias("place", "window"))
        .join(small_or_shuffled(asked), ["form", "window"]).select("key", "form", "place", "item_id", "at", "slots").distinct()
    )
    found = texts.join(small_or_shuffled(cut(hits.select("key").distinct())), "key", "left_semi")
    marked = found.groupBy("key").agg(F.first("text").alias("text")).select("key", _marked(F.col("text")).alias("text")).select(
        "key", F.array(_words(F.col("text")), _words(_without_names(F.col("text"))), _words(_bare(F.col("text")))).alias("marked")
    )
    # Windows of one copy lie equally far from their places in the item. A copy fills equal slots alike; where it
    # doesn't, the values may be unrelated, so that only windows with such a slot go.
    filled = _slots(F.get("marked", kind), F.col("place"), length)
    matched = hits.join(marked, "key").select(
        "key", "item_id", "form", "at", (F.col("place") - F.col("at")).alias("shift"),
        F.arrays_zip("slots", filled.alias("filled")).alias("pairs"),
    )
    # A first word of a sentence that is no name has to stay.
    stays = lambda p: ~p["slots"].startswith(f"{_MARK}s") | (F.substring(p["slots"], 3, 1_000) == F.substring(p["filled"], 3, 1_000))
    matched = matched.where(F.forall("pairs", stays))
    copy = ["key", "item_id", "form", "shift"]
    filled = matched.select(*copy, "at", F.explode("pairs").alias("p")).select(*copy, "at", "p.*")
    unlike = filled.groupBy(*copy, "slots").agg(F.min("filled").alias("least"), F.max("filled").alias("most")).where("least < most")
    broken = filled.join(unlike, [*copy, "slots"], "left_semi").select(*copy, "at").distinct()
    leaks = (
        matched.join(broken, [*copy, "at"], "left_anti")
        .select("key", "item_id", "at", sets).groupBy("key", "item_id", "set").agg(F.countDistinct("at").alias("windows"))
        .join(sizes, ["item_id", "set"])
        .where(F.col("windows") >= share * F.col("all"))
        .groupBy("key", "item_id").agg(F.max(F.struct((F.col("windows") / F.col("all")).alias("share"), "windows")).alias("best"))
        .select("key", "item_id", "best.windows", "best.share")
    )
    return found.select("key", "doc_id").distinct().join(leaks, "key").drop("key").distinct()
