"""Where single words mislead: phrases that turn them round, and words whose sentiment changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainlex.functions import text
from domainlex.functions.metrics import association, ratio
from domainlex.operators import lexicon
from domainlex.operators.scoring import MAX_BROADCAST_ROWS
from domainlex.session import stage

MIN_COUNT = 10
#: A word's sentiment has changed where the statistic is at least this.
THRESHOLD = 30.0
#: Differences below this are rounding.
TINY = 1e-9


def telling_phrases(train_rows: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Pairs of neighbouring words whose positive share lies below, or above, those of both words elsewhere.

    Per category and pair: ``first_word, second_word, n_pos, n_neg`` and ``statistic``, the smaller of two
    likelihood ratios, of the pair against each word's other occurrences.  Pairs that stand fewer than
    ``min_count`` times are left out.

    A pair is never more frequent than its words, so pairs with a rare word are dropped before they are
    counted, as long as the list of frequent words is small enough to be broadcast.
    """
    words = stage(lexicon.class_word_counts(train_rows).where((F.col("word") != "") & (F.col("c") >= min_count)), "frequent-words")
    tokens = text.tokens("cleanedReview")
    pairs = F.zip_with(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))), F.slice(tokens, 2, F.size(tokens)),
                       lambda first, second: F.struct(first.alias("first_word"), second.alias("second_word")))
    found = train_rows.where("cleanedReview IS NOT NULL").select("category", "target", F.inline(pairs)) \
        .where("first_word != '' AND second_word != '' AND first_word != second_word")
    if words.count() <= MAX_BROADCAST_ROWS:
        for place in ("first_word", "second_word"):
            found = found.join(F.broadcast(words.select("category", F.col("word").alias(place))), ["category", place], "left_semi")
    counted = found.groupBy("category", "first_word", "second_word").agg(
        F.count_if("target").alias("n_pos"), F.count_if(~F.col("target")).alias("n_neg")).where(F.col("n_pos") + F.col("n_neg") >= min_count)
    for place in ("first", "second"):
        counted = counted.join(words.select("category", F.col("word").alias(f"{place}_word"), F.col("c_pos").alias(f"{place}_pos"),
                                            F.col("c_neg").alias(f"{place}_neg")), ["category", f"{place}_word"])
    n_pos, n_neg = F.col("n_pos"), F.col("n_neg")

    def elsewhere(place: str) -> tuple[Column, Column]:
        return F.col(f"{place}_pos") - n_pos, F.col(f"{place}_neg") - n_neg

    def beyond(place: str) -> Column:
        """Above 0 where the pair is more often positive than the word elsewhere; whole numbers, so without rounding."""
        pos, neg = elsewhere(place)
        return n_pos * neg - pos * n_neg
    both = [elsewhere(place)[0] + elsewhere(place)[1] > 0 for place in ("first", "second")]
    apart = ((beyond("first") > 0) & (beyond("second") > 0)) | ((beyond("first") < 0) & (beyond("second") < 0))
    statistic = F.least(*[association(n_pos, n_neg, *elsewhere(place)) for place in ("first", "second")])
    return counted.where(both[0] & both[1] & apart).select("category", "first_word", "second_word", "n_pos", "n_neg", statistic.alias("statistic"))


def word_sentiment_changes(dated: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per category and word with rows in several months: the month that best parts its labels, and how clearly.

    ``dated`` holds prepared reviews with ``unixReviewTime``.  A review counts once for each of its distinct
    words.  A word has at most one row per month, so its months are compared in one window.
    """
    day = F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86_400).cast("int"))
    words = F.array_distinct(text.tokens("cleanedReview"))
    monthly = dated.where("unixReviewTime IS NOT NULL").select("category", "target", F.trunc(day, "month").alias("month"), F.explode(words).alias("word")) \
        .where("word != ''").groupBy("category", "word", "month").agg(F.count_if("target").alias("pos"), F.count_if(~F.col("target")).alias("neg"))
    whole = Window.partitionBy("category", "word")
    before = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    cuts = monthly.select("category", "word", "month", *[F.sum(name).over(before).alias(f"{name}_before") for name in ("pos", "neg")],
                          *[F.sum(name).over(whole).alias(f"{name}_all") for name in ("pos", "neg")]).where("pos_before IS NOT NULL")
    pos, neg = F.col("pos_before"), F.col("neg_before")
    later = F.col("pos_all") - pos, F.col("neg_all") - neg
    valued = cuts.withColumn("value", association(pos, neg, *later)).withColumn("best", F.max("value").over(whole))
    chosen = valued.where(F.col("value") >= F.col("best") - TINY).groupBy("category", "word").agg(F.min(F.struct(
        "month", ratio(pos, pos + neg).alias("share_before"), ratio(later[0], later[0] + later[1]).alias("share_after"), "value")).alias("cut"))
    statistic = F.when(F.col("cut.value") < TINY, 0.0).otherwise(F.col("cut.value"))
    return chosen.select("category", "word", F.col("cut.month").alias("change_month"), "cut.share_before", "cut.share_after",
                         statistic.alias("statistic"), (statistic >= threshold).alias("changed"))
