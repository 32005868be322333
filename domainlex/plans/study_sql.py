"""Reference SQL for the study's queries, in DuckDB's dialect.

Each constant states, in plain SQL over views named after the stored tables
(``reviews``, ``review_lines``, ``manifests``, ``lexicon_files``), what the
query of the same name in ``domainlex.plans.study`` returns.  They are
single-machine statements for checking results on small tables; the Spark
plans compute the same rows without whole-stratum windows or cross joins.

Dialect notes: DuckDB lower-cases ``İ`` to ``i`` while Spark gives ``i`` plus
U+0307, so the text is rewritten first; DuckDB sorts nulls last unless told
otherwise; its integer ``sum`` and ``count_if`` are cast to ``BIGINT``; and it
resolves names without regard to case, like Spark, so ``N_pos`` and ``n_pos``
only meet in the final projection.
"""

from domainlex.functions.text import STRIP_PATTERN


def _clean(col: str) -> str:
    """The text-cleaning expression of ``domainlex.functions.text.clean_text``."""
    return (f"regexp_replace(regexp_replace(lower(replace({col}, 'İ', 'i' || chr(775))), "
            f"'{STRIP_PATTERN}', '', 'g'), '[^a-z ]', ' ', 'g')")


PREPARED_CTE = f"""
prepared AS (
  SELECT category, source_file, line_no, concat_ws('-', asin, reviewerID) AS reviewID, asin, reviewerID,
         overall, {_clean('reviewText')} AS cleanedReview, overall > 3 AS target
  FROM reviews WHERE overall IS NOT NULL AND overall <> 3
)"""

SPLIT_CTE = PREPARED_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category, target
                               ORDER BY md5('42:' || reviewID), reviewID, overall, cleanedReview NULLS FIRST,
                                        source_file, line_no) AS rn,
         count(*) OVER (PARTITION BY category, target) AS n
  FROM prepared
),
split_rows AS (
  SELECT category, source_file, line_no, reviewID, asin, reviewerID, overall, cleanedReview, target,
         CASE WHEN rn <= n // 5 THEN 'test' ELSE 'train' END AS split
  FROM ranked
),
train AS (SELECT * FROM split_rows WHERE split = 'train')"""


def _lexicon_ctes(prior: str | None) -> str:
    p_pos = ("CASE WHEN r.n_pos + r.n_neg = 0 THEN NULL ELSE r.n_pos / (r.n_pos + r.n_neg) END"
             if prior is None else prior)
    return f""",
train_tokens AS (
  SELECT category, target, unnest(string_split(cleanedReview, ' ')) AS word
  FROM train WHERE cleanedReview IS NOT NULL
),
class_counts AS (
  SELECT category, word, count(*)::BIGINT AS c, count_if(target)::BIGINT AS c_pos,
         count_if(NOT target)::BIGINT AS c_neg
  FROM train_tokens GROUP BY category, word
),
totals AS (
  SELECT category, sum(c)::BIGINT AS t_all, sum(c_pos)::BIGINT AS t_pos, sum(c_neg)::BIGINT AS t_neg,
         count(*)::BIGINT AS vocab
  FROM class_counts GROUP BY category
),
review_counts AS (
  SELECT category, count_if(target)::BIGINT AS n_pos, count_if(NOT target)::BIGINT AS n_neg
  FROM train GROUP BY category
),
stats AS (
  SELECT r.category, coalesce(t.t_all, 0) AS t_all, coalesce(t.t_pos, 0) AS t_pos,
         coalesce(t.t_neg, 0) AS t_neg, coalesce(t.vocab, 0) AS vocab, r.n_pos, r.n_neg,
         {p_pos} AS p_pos
  FROM review_counts r LEFT JOIN totals t USING (category)
),
likelihoods AS (
  SELECT w.category, w.word, w.c, w.c_pos, w.c_neg,
         (w.c + 1) / (s.t_all + s.vocab) AS p_w,
         (w.c_pos + 1) / (s.t_pos + s.vocab) AS p_w_pos,
         (w.c_neg + 1) / (s.t_neg + s.vocab) AS p_w_neg,
         s.p_pos, 1 - s.p_pos AS p_neg
  FROM class_counts w JOIN stats s USING (category)
),
probabilities AS (
  SELECT *, p_pos * p_w_pos / p_w AS p_pos_w, p_neg * p_w_neg / p_w AS p_neg_w FROM likelihoods
),
lexicon AS (SELECT category, word, p_pos_w - p_neg_w AS score FROM probabilities)"""


SCORING_CTES = """,
review_tokens AS (
  SELECT category AS review_category, split AS review_set, reviewID, overall, target,
         unnest(string_split(cleanedReview, ' ')) AS word
  FROM split_rows WHERE cleanedReview IS NOT NULL
),
scores AS (
  SELECT t.review_category, t.review_set, t.reviewID, t.overall, t.target, l.category AS lexicon_category,
         sum(l.score) AS review_score, count(*)::BIGINT AS matched_tokens
  FROM review_tokens t JOIN lexicon l ON t.word = l.word
  WHERE t.word <> '' AND l.score IS NOT NULL
  GROUP BY ALL
),
preds AS (SELECT *, review_score >= 0 AS pred FROM scores),
cats AS (SELECT DISTINCT category FROM prepared),
grid AS (
  SELECT r.category AS review_category, l.category AS lexicon_category, s.review_set
  FROM cats r, cats l, (VALUES ('train'), ('test')) s(review_set)
),
cell_counts AS (
  SELECT review_category, lexicon_category, review_set,
         count_if(target AND pred)::BIGINT AS tp, count_if(NOT target AND NOT pred)::BIGINT AS tn,
         count_if(NOT target AND pred)::BIGINT AS fp, count_if(target AND NOT pred)::BIGINT AS fn
  FROM preds GROUP BY ALL
),
matrix_counts AS (
  SELECT g.review_category, g.lexicon_category, g.review_set,
         coalesce(c.tp, 0) AS tp, coalesce(c.tn, 0) AS tn, coalesce(c.fp, 0) AS fp, coalesce(c.fn, 0) AS fn
  FROM grid g LEFT JOIN cell_counts c USING (review_category, lexicon_category, review_set)
),
matrix_rates AS (
  SELECT *,
         CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
         CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + tn + fp + fn = 0 THEN NULL ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy
  FROM matrix_counts
),
matrix AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN NULL ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM matrix_rates
)"""

LEXICON_CHAIN = "WITH " + SPLIT_CTE + _lexicon_ctes(None)
BALANCED_CHAIN = "WITH " + SPLIT_CTE + _lexicon_ctes("0.5")
MATRIX_CHAIN = LEXICON_CHAIN + SCORING_CTES
BALANCED_MATRIX_CHAIN = BALANCED_CHAIN + SCORING_CTES

MATRIX_COLUMNS = ("review_category, lexicon_category, review_set, tp, tn, fp, fn, "
                  "recall, precision, accuracy, f1")

CLEAN_TEXT_SQL = f"""
SELECT category, source_file, line_no, reviewText, {_clean('reviewText')} AS cleanedReview FROM reviews
"""

REVIEW_KEY_SQL = """
SELECT category, source_file, line_no, asin, reviewerID, concat_ws('-', asin, reviewerID) AS reviewID FROM reviews
"""

PREPARE_REVIEWS_SQL = "WITH " + PREPARED_CTE + " SELECT * FROM prepared"

TOKENIZE_REVIEWS_SQL = "WITH " + PREPARED_CTE + """
SELECT category, source_file, line_no, target, (pos - 1)::INTEGER AS pos, tokens[pos] AS word
FROM (SELECT *, string_split(cleanedReview, ' ') AS tokens FROM prepared WHERE cleanedReview IS NOT NULL) p,
     range(1, len(tokens) + 1) r(pos)
"""

STRATIFIED_SPLIT_SQL = "WITH " + SPLIT_CTE + " SELECT * FROM split_rows"

SPLIT_SUMMARY_SQL = "WITH " + SPLIT_CTE + """
SELECT category, target, count(*)::BIGINT AS rows, count_if(split = 'train')::BIGINT AS train_rows,
       count_if(split = 'test')::BIGINT AS test_rows
FROM split_rows GROUP BY category, target
"""

SPLIT_LEAKAGE_SQL = "WITH " + SPLIT_CTE + """
SELECT category, reviewID, count_if(split = 'train')::BIGINT AS train_rows,
       count_if(split = 'test')::BIGINT AS test_rows, count(DISTINCT target) > 1 AS mixed_labels
FROM split_rows GROUP BY category, reviewID
HAVING count_if(split = 'train') > 0 AND count_if(split = 'test') > 0
"""

WORD_COUNTS_SQL = LEXICON_CHAIN + " SELECT category, word, c FROM class_counts"

CLASS_WORD_COUNTS_SQL = LEXICON_CHAIN + " SELECT category, word, c, c_pos, c_neg FROM class_counts"

CORPUS_STATS_SQL = LEXICON_CHAIN + """
SELECT category, t_all AS N, t_pos AS N_pos, t_neg AS N_neg, vocab AS V, n_pos, n_neg FROM stats
"""

CLASS_PRIORS_SQL = LEXICON_CHAIN + " SELECT category, n_pos, n_neg, p_pos, 1 - p_pos AS p_neg FROM stats"

WORD_PROBABILITIES_SQL = LEXICON_CHAIN + """
SELECT category, word, c, c_pos, c_neg, p_w, p_w_pos, p_w_neg, p_pos_w, p_neg_w FROM probabilities
"""

LEXICON_SQL = LEXICON_CHAIN + " SELECT category, word, score FROM lexicon"

LEXICON_BALANCED_PRIOR_SQL = BALANCED_CHAIN + " SELECT category, word, score FROM lexicon"

POOLED_LEXICON_SQL = "WITH " + SPLIT_CTE.replace(
    "train AS (SELECT * FROM split_rows WHERE split = 'train')",
    "train AS (SELECT * REPLACE ('all' AS category) FROM split_rows WHERE split = 'train')",
) + _lexicon_ctes(None) + " SELECT word, c, p_pos_w - p_neg_w AS score FROM probabilities"

RATING_PRIORS_SQL = """
SELECT category, count_if(overall IN (4, 5))::BIGINT AS n_pos, count_if(overall IN (1, 2))::BIGINT AS n_neg,
       CASE WHEN count_if(overall IN (1, 2, 4, 5)) = 0 THEN NULL
            ELSE count_if(overall IN (4, 5)) / count_if(overall IN (1, 2, 4, 5)) END AS p_pos,
       1 - CASE WHEN count_if(overall IN (1, 2, 4, 5)) = 0 THEN NULL
            ELSE count_if(overall IN (4, 5)) / count_if(overall IN (1, 2, 4, 5)) END AS p_neg
FROM reviews WHERE overall IS NOT NULL GROUP BY category
"""

RATING_LEXICON_CTES = f"""
rated AS (
  SELECT category, overall, {_clean('reviewText')} AS cleanedReview FROM reviews WHERE overall IS NOT NULL
),
rating_priors AS ({RATING_PRIORS_SQL}),
rated_tokens AS (
  SELECT category, overall, unnest(string_split(cleanedReview, ' ')) AS word
  FROM rated WHERE cleanedReview IS NOT NULL
),
rated_counts AS (
  SELECT category, word, count(*)::BIGINT AS c, count_if(overall >= 3)::BIGINT AS c_pos,
         count_if(overall <= 3)::BIGINT AS c_neg
  FROM rated_tokens GROUP BY category, word
),
rated_totals AS (
  SELECT category, sum(c)::BIGINT AS t_all, sum(c_pos)::BIGINT AS t_pos, sum(c_neg)::BIGINT AS t_neg,
         count(*)::BIGINT AS vocab
  FROM rated_counts GROUP BY category
),
rating_lexicon AS (
  SELECT w.category, w.word, w.c, w.c_pos, w.c_neg,
         p.p_pos * ((w.c_pos + 1) / (t.t_pos + t.vocab)) / ((w.c + 1) / (t.t_all + t.vocab))
         - p.p_neg * ((w.c_neg + 1) / (t.t_neg + t.vocab)) / ((w.c + 1) / (t.t_all + t.vocab)) AS score
  FROM rated_counts w JOIN rated_totals t USING (category) JOIN rating_priors p USING (category)
)"""

RATING_LEXICON_SQL = "WITH " + RATING_LEXICON_CTES + " SELECT category, word, c, c_pos, c_neg, score FROM rating_lexicon"

RATING_HISTOGRAM_SQL = """
SELECT category, overall, count(*)::BIGINT AS reviews FROM reviews GROUP BY category, overall
"""

REVIEW_SCORES_SQL = MATRIX_CHAIN + """
SELECT review_category, review_set, reviewID, overall, target, lexicon_category, review_score, matched_tokens
FROM scores
"""

PREDICTIONS_SQL = MATRIX_CHAIN + """
SELECT review_category, review_set, reviewID, overall, target, lexicon_category, review_score, pred FROM preds
"""

CATEGORY_PAIR_GRID_SQL = MATRIX_CHAIN + " SELECT * FROM grid"

CONFUSION_COUNTS_SQL = MATRIX_CHAIN + """
SELECT review_category AS category, review_set, tp, tn, fp, fn FROM matrix_counts
WHERE review_category = lexicon_category
"""

CLASSIFICATION_METRICS_SQL = MATRIX_CHAIN + """
SELECT review_category AS category, review_set, tp, tn, fp, fn, recall, precision, accuracy, f1 FROM matrix
WHERE review_category = lexicon_category
"""

CROSS_DOMAIN_MATRIX_SQL = MATRIX_CHAIN + f" SELECT {MATRIX_COLUMNS} FROM matrix"

CROSS_DOMAIN_MATRIX_BALANCED_SQL = BALANCED_MATRIX_CHAIN + f" SELECT {MATRIX_COLUMNS} FROM matrix"

RATING_LEXICON_MATRIX_SQL = (
    MATRIX_CHAIN.replace(
        "lexicon AS (SELECT category, word, p_pos_w - p_neg_w AS score FROM probabilities)",
        RATING_LEXICON_CTES.strip() + ",\nlexicon AS (SELECT category, word, score FROM rating_lexicon)")
    + f" SELECT {MATRIX_COLUMNS} FROM matrix")

LEXICON_RANKING_QUALITY_SQL = MATRIX_CHAIN + """,
places AS (
  SELECT review_category, lexicon_category, review_set, target,
         rank() OVER same_cell + (count(*) OVER equal_scores - 1) / 2 AS place
  FROM (SELECT *, round(review_score, 9) AS rounded FROM scores)
  WINDOW same_cell AS (PARTITION BY review_category, lexicon_category, review_set ORDER BY rounded),
         equal_scores AS (PARTITION BY review_category, lexicon_category, review_set, rounded)
),
cells AS (
  SELECT review_category, lexicon_category, review_set, count_if(target)::BIGINT AS positives,
         count_if(NOT target)::BIGINT AS negatives, sum(place) FILTER (target) AS place_sum
  FROM places GROUP BY ALL
)
SELECT review_category, lexicon_category, review_set, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (place_sum - positives * (positives + 1) / 2) / (positives * negatives) END AS auc
FROM grid LEFT JOIN cells USING (review_category, lexicon_category, review_set)
"""

EVALUATE_PAIR_SQL = MATRIX_CHAIN + f"""
SELECT {MATRIX_COLUMNS} FROM (SELECT 'Garden_Tools' AS review_category, 'Audio_Gear' AS lexicon_category,
                                     'test' AS review_set) p
LEFT JOIN matrix USING (review_category, lexicon_category, review_set)
"""

REVIEW_LENGTH_STATS_SQL = "WITH " + PREPARED_CTE + """,
lengths AS (
  SELECT category, target, cleanedReview, len(string_split(cleanedReview, ' ')) AS n_all,
         len(list_filter(string_split(cleanedReview, ' '), lambda x: x <> '')) AS n_words
  FROM prepared
)
SELECT category, target, count(*)::BIGINT AS reviews, count_if(cleanedReview IS NULL)::BIGINT AS null_text,
       avg(n_words) FILTER (WHERE cleanedReview IS NOT NULL) AS mean_words,
       (max(n_words) FILTER (WHERE cleanedReview IS NOT NULL))::BIGINT AS max_words,
       CASE WHEN coalesce(sum(n_all), 0) = 0 THEN NULL ELSE sum(n_all - n_words) / sum(n_all) END AS empty_token_share
FROM lengths GROUP BY category, target
"""

DATA_QUALITY_REPORT_SQL = f"""
WITH shared AS (
  SELECT category, count(*)::BIGINT AS shared_keys FROM (
    SELECT category, concat_ws('-', asin, reviewerID) AS reviewID FROM reviews
    WHERE asin IS NOT NULL AND reviewerID IS NOT NULL
    GROUP BY category, reviewID HAVING count(DISTINCT (source_file, line_no)) >= 2)
  GROUP BY category
),
main AS (
  SELECT category, count(*)::BIGINT AS rows, count(DISTINCT (source_file, line_no))::BIGINT AS distinct_lines,
         count_if(overall IS NULL)::BIGINT AS null_rating, count_if(overall = 3)::BIGINT AS neutral,
         count_if(overall IS NOT NULL AND overall NOT IN (1, 2, 3, 4, 5))::BIGINT AS off_scale,
         count_if(reviewText IS NULL)::BIGINT AS null_text,
         count_if(reviewText IS NOT NULL AND regexp_replace(reviewText, '{STRIP_PATTERN}', '', 'g') = '')::BIGINT
           AS blank_text,
         count_if(asin IS NULL)::BIGINT AS null_asin, count_if(reviewerID IS NULL)::BIGINT AS null_reviewer
  FROM reviews GROUP BY category
)
SELECT m.category, rows, distinct_lines, rows - distinct_lines AS repeated_rows, null_rating, neutral, off_scale,
       null_text, blank_text, null_asin, null_reviewer, coalesce(s.shared_keys, 0) AS shared_keys
FROM main m LEFT JOIN shared s ON m.category = s.category
"""

CONFLICTING_REVIEW_KEYS_SQL = """
SELECT category, concat_ws('-', asin, reviewerID) AS reviewID,
       count(DISTINCT (source_file, line_no))::BIGINT AS lines, count(DISTINCT overall)::BIGINT AS ratings,
       count(DISTINCT reviewText)::BIGINT AS texts, min(unixReviewTime) AS first_time,
       max(unixReviewTime) AS last_time
FROM reviews WHERE asin IS NOT NULL AND reviewerID IS NOT NULL
GROUP BY category, reviewID HAVING count(DISTINCT (source_file, line_no)) >= 2
"""

TOP_PRODUCTS_BY_REVIEWS_SQL = """
WITH lines AS (SELECT DISTINCT category, asin, source_file, line_no FROM reviews WHERE asin IS NOT NULL),
per_product AS (SELECT category, asin, count(*)::BIGINT AS reviews FROM lines GROUP BY category, asin),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY reviews DESC, asin) AS rank,
         sum(reviews) OVER (PARTITION BY category) AS total
  FROM per_product
)
SELECT category, rank::INTEGER AS rank, asin, reviews, reviews / total AS share FROM ranked WHERE rank <= 10
"""


def _stem(col: str) -> str:
    return f"split_part(regexp_extract({col}, '[^/]*$'), '.', 1)"


def _category_of_stem(stem: str) -> str:
    return (f"CASE WHEN starts_with({stem}, 'reviews_') AND ends_with({stem}, '_5') AND length({stem}) >= 10 "
            f"THEN substr({stem}, 9, length({stem}) - 10) END")


CATEGORY_FROM_PATH_SQL = f"""
WITH files AS (SELECT DISTINCT source_file FROM review_lines),
stems AS (SELECT source_file, {_stem('source_file')} AS file_stem FROM files)
SELECT source_file, file_stem, {_category_of_stem('file_stem')} AS category FROM stems
"""

URL_MANIFEST_SQL = f"""
WITH urls AS (
  SELECT DISTINCT unnest(regexp_split_to_array(content, '[ \\t\\r\\n]+')) AS url
  FROM manifests WHERE path = 'review-urls/reviews_urls.txt'
),
named AS (SELECT url, regexp_extract(url, '[^/]*$') AS file_name, {_stem('url')} AS file_stem
          FROM urls WHERE url <> '')
SELECT url, file_name, file_stem, {_category_of_stem('file_stem')} AS category FROM named
"""

MANIFEST_NAMES_CTE = """
manifest_lines AS (
  SELECT unnest(string_split(content, chr(10))) AS line FROM manifests WHERE path = 'review-urls/reviews.txt'
),
manifest_names AS (
  SELECT DISTINCT category FROM (
    SELECT CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS category
    FROM manifest_lines)
  WHERE regexp_replace(category, '""" + STRIP_PATTERN + """', '', 'g') <> ''
)"""

CATEGORY_CATALOG_SQL = "WITH " + MANIFEST_NAMES_CTE + """,
present AS (SELECT DISTINCT category FROM reviews)
SELECT n.category,
       'reviews/downloaded/reviews_' || n.category || '_5.json' AS raw_json,
       'reviews/processed/' || n.category AS processed,
       'reviews/train/' || n.category AS train,
       'reviews/test/' || n.category AS test,
       'lexicons/raw/' || n.category AS lexicon_raw,
       'lexicons/processed/' || n.category || '.csv' AS lexicon_csv,
       p.category IS NOT NULL AS has_reviews
FROM manifest_names n LEFT JOIN present p ON n.category = p.category
"""

SELECT_MANIFEST_CATEGORIES_SQL = "WITH " + MANIFEST_NAMES_CTE + """
SELECT * FROM reviews WHERE category IN (SELECT category FROM manifest_names)
"""


def _lexicon_lines(files: str, keep: str) -> str:
    return f"""SELECT {keep}, CASE WHEN split_part(line, ',', 1) IN ('', '""') THEN NULL
                      ELSE split_part(line, ',', 1) END AS word,
       CASE WHEN contains(line, ',') THEN TRY_CAST(substr(line, length(split_part(line, ',', 1)) + 2) AS DOUBLE)
       END AS score
FROM (SELECT {keep}, unnest(string_split(content, chr(10))) AS line FROM {files}) WHERE line <> ''"""


READ_STORED_LEXICONS_SQL = """
WITH files AS (
  SELECT path, content FROM lexicon_files
  WHERE starts_with(path, 'lexicon/reviews_Toddler_Care_5/') AND ends_with(path, '.csv')
    AND NOT contains(substr(path, 32), '/')
)
SELECT word, score FROM (""" + _lexicon_lines("files", "path") + ")"

STORED_LEXICONS_CTE = """
stored_files AS (
  SELECT regexp_replace(regexp_replace(split_part(path, '/', 2), '^reviews_', ''), '_5$', '') AS category, content
  FROM lexicon_files
  WHERE starts_with(path, 'lexicon/') AND len(string_split(path, '/')) = 3
    AND ends_with(split_part(path, '/', 2), '_5') AND ends_with(path, '.csv')
),
stored AS (""" + _lexicon_lines("stored_files", "category") + ")"

CONSOLIDATE_LEXICONS_SQL = "WITH " + STORED_LEXICONS_CTE + " SELECT category, word, score FROM stored"

LEXICON_DRIFT_SQL = LEXICON_CHAIN + "," + STORED_LEXICONS_CTE + """,
old AS (SELECT category, word, avg(score) AS stored_score FROM stored WHERE word IS NOT NULL GROUP BY ALL),
new AS (SELECT category, word, score AS fresh_score FROM lexicon WHERE word <> ''),
both_cats AS (SELECT DISTINCT category FROM old INTERSECT SELECT DISTINCT category FROM new),
drift AS (
  SELECT coalesce(o.category, n.category) AS category, coalesce(o.word, n.word) AS word, o.stored_score,
         n.fresh_score
  FROM (SELECT * FROM old WHERE category IN (SELECT category FROM both_cats)) o
  FULL JOIN (SELECT * FROM new WHERE category IN (SELECT category FROM both_cats)) n
    ON o.category = n.category AND o.word = n.word
)
SELECT category, word, stored_score, fresh_score, fresh_score - stored_score AS diff,
       coalesce(stored_score IS NOT NULL AND fresh_score IS NOT NULL AND ((stored_score < 0) <> (fresh_score < 0)),
                false) AS sign_changed
FROM drift
"""

STORED_LEXICON_MATRIX_SQL = (
    MATRIX_CHAIN.replace(
        "lexicon AS (SELECT category, word, p_pos_w - p_neg_w AS score FROM probabilities)",
        STORED_LEXICONS_CTE.strip() + ",\nlexicon AS (SELECT category, word, score FROM stored)")
    .replace("FROM cats r, cats l,", "FROM cats r, (SELECT DISTINCT category FROM stored) l,")
    + f" SELECT {MATRIX_COLUMNS} FROM matrix")

LEXICON_CSV_ROUNDTRIP_SQL = LEXICON_CHAIN + """
SELECT category, CASE WHEN word = '' THEN NULL ELSE word END AS word, score FROM lexicon
"""

RESULTS_CSV_ROUNDTRIP_SQL = CROSS_DOMAIN_MATRIX_SQL

PARQUET_SPLIT_ROUNDTRIP_SQL = "WITH " + SPLIT_CTE + """
SELECT * FROM split_rows WHERE category = 'Garden_Tools' AND split = 'train'
"""

PREPARE_REVIEWS_JOB_SQL = "WITH " + MANIFEST_NAMES_CTE + "," + PREPARED_CTE + """
SELECT * FROM prepared WHERE category IN (SELECT category FROM manifest_names)
"""

SPLIT_REVIEWS_JOB_SQL = "WITH " + MANIFEST_NAMES_CTE + "," + SPLIT_CTE + """
SELECT * FROM split_rows WHERE category IN (SELECT category FROM manifest_names)
"""

TRAIN_LEXICONS_JOB_SQL = LEXICON_CHAIN + "," + MANIFEST_NAMES_CTE + """
SELECT category, word, score FROM lexicon WHERE category IN (SELECT category FROM manifest_names)
"""

EVALUATE_LEXICONS_JOB_SQL = MATRIX_CHAIN + "," + MANIFEST_NAMES_CTE + f"""
SELECT {MATRIX_COLUMNS} FROM matrix
WHERE review_category IN (SELECT category FROM manifest_names)
  AND lexicon_category IN (SELECT category FROM manifest_names)
"""

SENTIMENT_STUDY_END_TO_END_SQL = EVALUATE_LEXICONS_JOB_SQL

TRAIN_RATING_LEXICONS_JOB_SQL = "WITH " + RATING_LEXICON_CTES + f""",
urls AS (
  SELECT DISTINCT unnest(regexp_split_to_array(content, '[ \\t\\r\\n]+')) AS url
  FROM manifests WHERE path = 'review-urls/reviews_urls.txt'
),
url_categories AS (SELECT {_category_of_stem(_stem('url'))} AS category FROM urls WHERE url <> '')
SELECT category, word, score FROM rating_lexicon
WHERE category IN (SELECT category FROM url_categories WHERE category IS NOT NULL)
"""

TOKEN_COVERAGE_SQL = MATRIX_CHAIN + """,
set_tokens AS (
  SELECT review_category, review_set, count(*)::BIGINT AS tokens FROM review_tokens WHERE word <> '' GROUP BY ALL
),
matched AS (
  SELECT t.review_category, l.category AS lexicon_category, t.review_set, count(*)::BIGINT AS matched
  FROM review_tokens t JOIN (SELECT DISTINCT category, word FROM lexicon WHERE score IS NOT NULL) l
    ON t.word = l.word
  WHERE t.word <> ''
  GROUP BY ALL
)
SELECT g.review_category, g.lexicon_category, g.review_set, coalesce(s.tokens, 0) AS tokens,
       coalesce(m.matched, 0) AS matched,
       CASE WHEN coalesce(s.tokens, 0) = 0 THEN NULL ELSE coalesce(m.matched, 0) / s.tokens END AS coverage
FROM grid g
LEFT JOIN set_tokens s ON g.review_category = s.review_category AND g.review_set = s.review_set
LEFT JOIN matched m ON g.review_category = m.review_category AND g.lexicon_category = m.lexicon_category
                   AND g.review_set = m.review_set
"""

UNSCORED_REVIEW_COUNTS_SQL = MATRIX_CHAIN + """,
set_reviews AS (
  SELECT category AS review_category, split AS review_set, count(*)::BIGINT AS reviews
  FROM (SELECT DISTINCT category, split, reviewID, overall FROM split_rows) GROUP BY ALL
),
scored AS (SELECT review_category, lexicon_category, review_set, count(*)::BIGINT AS scored FROM scores GROUP BY ALL)
SELECT g.review_category, g.lexicon_category, g.review_set, coalesce(r.reviews, 0) AS reviews,
       coalesce(s.scored, 0) AS scored, coalesce(r.reviews, 0) - coalesce(s.scored, 0) AS unscored
FROM grid g
LEFT JOIN set_reviews r ON g.review_category = r.review_category AND g.review_set = r.review_set
LEFT JOIN scored s ON g.review_category = s.review_category AND g.lexicon_category = s.lexicon_category
                  AND g.review_set = s.review_set
"""

SCORE_DISTRIBUTION_SQL = MATRIX_CHAIN + """
SELECT review_category, lexicon_category, review_set, count(*)::BIGINT AS scored, min(review_score) AS min_score,
       max(review_score) AS max_score, avg(review_score) AS mean_score, avg(pred::INTEGER) AS positive_share,
       avg(target::INTEGER) AS actual_positive_share
FROM preds GROUP BY ALL
"""

DOMAIN_TRANSFER_SUMMARY_SQL = MATRIX_CHAIN + """,
test AS (SELECT * FROM matrix WHERE review_set = 'test'),
own AS (SELECT lexicon_category, accuracy AS own_accuracy FROM test WHERE review_category = lexicon_category),
other AS (
  SELECT lexicon_category, count(*)::BIGINT AS other_cells, avg(accuracy) AS mean_other_accuracy,
         arg_min(review_category, (-accuracy, review_category)) AS best_other_category
  FROM test WHERE review_category <> lexicon_category AND accuracy IS NOT NULL GROUP BY lexicon_category
)
SELECT l.lexicon_category, o.own_accuracy, coalesce(x.other_cells, 0) AS other_cells, x.mean_other_accuracy,
       x.best_other_category, o.own_accuracy - x.mean_other_accuracy AS gap
FROM (SELECT DISTINCT lexicon_category FROM test) l
LEFT JOIN own o ON l.lexicon_category = o.lexicon_category
LEFT JOIN other x ON l.lexicon_category = x.lexicon_category
"""

BEST_LEXICON_PER_CATEGORY_SQL = MATRIX_CHAIN + """,
test AS (SELECT * FROM matrix WHERE review_set = 'test' AND accuracy IS NOT NULL),
best_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_category
                               ORDER BY accuracy DESC, f1 DESC NULLS LAST, lexicon_category) AS rn
  FROM test
)
SELECT r.review_category, r.lexicon_category AS best_lexicon, r.accuracy AS best_accuracy,
       (SELECT max(t.accuracy) FROM test t WHERE t.review_category = r.review_category
          AND t.lexicon_category = r.review_category) AS own_accuracy,
       r.lexicon_category = r.review_category AS own_is_best
FROM best_ranked r WHERE rn = 1
"""

POLARITY_FLIPS_SQL = LEXICON_CHAIN + """,
named AS (SELECT * FROM lexicon WHERE word <> '')
SELECT word, count(*)::BIGINT AS categories, count_if(score > 0)::BIGINT AS positive,
       count_if(score < 0)::BIGINT AS negative, max(score) AS max_score,
       arg_min(category, (-score, category)) AS max_category, min(score) AS min_score,
       arg_min(category, (score, category)) AS min_category
FROM named GROUP BY word HAVING count_if(score > 0) > 0 AND count_if(score < 0) > 0
"""

TOP_POLAR_WORDS_SQL = LEXICON_CHAIN + """,
named AS (SELECT * FROM lexicon WHERE word <> ''),
polar_ranked AS (
  SELECT category, 'positive' AS polarity,
         row_number() OVER (PARTITION BY category ORDER BY score DESC, word) AS rank, word, score FROM named
  UNION ALL
  SELECT category, 'negative' AS polarity,
         row_number() OVER (PARTITION BY category ORDER BY score ASC, word) AS rank, word, score FROM named
)
SELECT category, polarity, rank::INTEGER AS rank, word, score FROM polar_ranked WHERE rank <= 10
"""

LEXICON_SIMILARITY_SQL = LEXICON_CHAIN + """,
named AS (SELECT * FROM lexicon WHERE word <> ''),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, a.score AS x, b.score AS y
  FROM named a JOIN named b ON a.word = b.word AND a.category < b.category
)
SELECT a.category AS category_a, b.category AS category_b, count(x)::BIGINT AS shared_words,
       count_if((x >= 0) = (y >= 0)) / nullif(count(x), 0) AS sign_agreement,
       CASE WHEN count(x) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM (SELECT DISTINCT category FROM named) a JOIN (SELECT DISTINCT category FROM named) b ON a.category < b.category
LEFT JOIN pairs ON category_a = a.category AND category_b = b.category
GROUP BY a.category, b.category
"""


# ---------------------------------------------------------------- landed JSON lines

_BODY = "rtrim(value, chr(32) || chr(9) || chr(10) || chr(13))"
_JSON_KINDS = {
    "string": "= 'VARCHAR'",
    "number": "IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
    "integer": "IN ('BIGINT', 'UBIGINT')",
}
_JSON_FIELDS = [("reviewerID", "string"), ("asin", "string"), ("reviewerName", "string"),
                ("helpful", "integer_array"), ("reviewText", "string"), ("overall", "number"),
                ("summary", "string"), ("unixReviewTime", "integer"), ("reviewTime", "string")]


def _field_ok(name: str, kind: str) -> str:
    t = f"json_type({_BODY}, '$.{name}')"
    if kind == "integer_array":
        cond = (f"({t} = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract({_BODY}, '$.{name}[*]'), "
                f"lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'NULL'))), true))")
    else:
        cond = f"{t} {_JSON_KINDS[kind]}"
    return f"({t} IS NULL OR {t} = 'NULL' OR {cond})"


LINE_REASON = (
    f"CASE WHEN value IS NULL OR regexp_replace(value, '{STRIP_PATTERN}', '', 'g') = '' THEN 'blank' "
    f"WHEN NOT coalesce(json_valid({_BODY}), false) OR json_type({_BODY}) <> 'OBJECT' THEN 'not_json_object' "
    f"WHEN NOT ({' AND '.join(_field_ok(n, k) for n, k in _JSON_FIELDS)}) THEN 'bad_field_type' END"
)

LANDED_CTE = f"""
landed_lines AS (
  SELECT source_file, line_no, value, landed_at, {LINE_REASON} AS reason, {_BODY} AS body FROM review_lines
),
scanned AS (
  SELECT {_category_of_stem(_stem('source_file'))} AS category, source_file, line_no,
         json_extract_string(body, '$.reviewerID') AS reviewerID, json_extract_string(body, '$.asin') AS asin,
         json_extract_string(body, '$.reviewerName') AS reviewerName,
         json_extract(body, '$.helpful')::BIGINT[] AS helpful,
         json_extract_string(body, '$.reviewText') AS reviewText,
         json_extract(body, '$.overall')::DOUBLE AS overall, json_extract_string(body, '$.summary') AS summary,
         json_extract(body, '$.unixReviewTime')::BIGINT AS unixReviewTime,
         json_extract_string(body, '$.reviewTime') AS reviewTime, landed_at
  FROM landed_lines WHERE reason IS NULL
),
ingested AS (
  SELECT * FROM scanned QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1
)"""

SCAN_JSON_REVIEWS_SQL = "WITH " + LANDED_CTE + " SELECT * FROM scanned"

QUARANTINE_BAD_LINES_SQL = "WITH " + LANDED_CTE + """
SELECT source_file, line_no, value, landed_at, reason FROM landed_lines WHERE reason IS NOT NULL
"""

INGEST_LANDED_JSON_SQL = "WITH " + LANDED_CTE + " SELECT * FROM ingested"

_FOLDER_DAY = r"try_strptime(regexp_extract(source_file, '(?:^|/)landed/(\d{4}-\d{2}-\d{2})/', 1), '%Y-%m-%d')::DATE"

LANDING_LATENESS_REPORT_SQL = "WITH " + LANDED_CTE + f""",
days AS (
  SELECT {_FOLDER_DAY} AS folder_day,
         {_category_of_stem(_stem('source_file'))} AS category, source_file, line_no, landed_at::DATE AS landed_day,
         reason
  FROM landed_lines
)
SELECT folder_day, category, count(*)::BIGINT AS lines, count(DISTINCT (source_file, line_no))::BIGINT AS distinct_lines,
       count_if(landed_day > folder_day)::BIGINT AS late_lines,
       coalesce(max(CASE WHEN landed_day > folder_day THEN date_diff('day', folder_day, landed_day) END), 0)::INTEGER
         AS max_delay_days,
       count_if(reason IS NOT NULL)::BIGINT AS invalid_lines
FROM days GROUP BY folder_day, category
"""

LANDED_SCHEMA_CHANGES_SQL = "WITH " + LANDED_CTE + f""",
objects AS (
  SELECT row_number() OVER () AS object, {_FOLDER_DAY} AS folder_day, body FROM landed_lines
  WHERE reason IS NULL OR reason = 'bad_field_type'
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1
),
fields AS (
  SELECT object, folder_day, entry.key AS field,
         CASE entry.type WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
                         WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS found_type,
         CASE {' '.join(f"WHEN entry.key = '{name}' THEN CASE WHEN {_field_ok(name, kind)} THEN NULL ELSE 'retyped' END"
                        for name, kind in _JSON_FIELDS)} ELSE 'new' END AS change
  FROM (SELECT object, folder_day, body AS value, body FROM objects), json_each(body) AS entry(key, value_, type)
),
absent AS (
  SELECT object, folder_day, name AS field, NULL AS found_type, 'missing' AS change
  FROM objects, (SELECT unnest([{', '.join(f"'{name}'" for name, _ in _JSON_FIELDS)}]) AS name)
  WHERE NOT list_contains(json_keys(body), name)
)
SELECT folder_day, field, change, count(*)::BIGINT AS lines,
       (SELECT count(*) FROM objects o WHERE o.folder_day IS NOT DISTINCT FROM shown.folder_day)::BIGINT AS day_lines,
       coalesce(list_sort(list(DISTINCT found_type) FILTER (found_type IS NOT NULL)), []) AS found_types
FROM (SELECT * FROM fields WHERE change IS NOT NULL UNION ALL SELECT * FROM absent) shown
GROUP BY folder_day, field, change
"""

_REVIEW_FIELDS = ("category, source_file, line_no, reviewerID, asin, reviewerName, helpful, reviewText, overall, "
                  "summary, unixReviewTime, reviewTime, landed_at")

MERGE_REDELIVERED_REVIEWS_SQL = "WITH " + LANDED_CTE + f""",
candidates AS (
  SELECT concat_ws('-', asin, reviewerID) AS reviewID, {_REVIEW_FIELDS}, 1 AS src FROM reviews
  UNION ALL
  SELECT concat_ws('-', asin, reviewerID) AS reviewID, {_REVIEW_FIELDS}, 0 AS src FROM ingested
)
SELECT reviewID, {_REVIEW_FIELDS} FROM candidates
QUALIFY row_number() OVER (PARTITION BY category, reviewID
                           ORDER BY unixReviewTime DESC NULLS LAST, landed_at DESC NULLS LAST, src,
                                    source_file, line_no) = 1
"""


def _prepared_from(source: str, name: str = "prepared") -> str:
    return PREPARED_CTE.replace("prepared AS (", f"{name} AS (", 1).replace("FROM reviews WHERE", f"FROM {source} WHERE")


REFRESH_CATEGORY_REVIEWS_SQL = "WITH " + LANDED_CTE + f""",
refreshed_source AS (
  SELECT {_REVIEW_FIELDS} FROM reviews WHERE category NOT IN ('Audio_Gear', 'Snow_Sports')
  UNION ALL SELECT {_REVIEW_FIELDS} FROM reviews WHERE category IN ('Audio_Gear', 'Snow_Sports')
  UNION ALL SELECT {_REVIEW_FIELDS} FROM ingested WHERE category IN ('Audio_Gear', 'Snow_Sports')
),""" + _prepared_from("refreshed_source", "refreshed") + " SELECT * FROM refreshed"

STREAMING_REVIEW_INGEST_SQL = "WITH " + LANDED_CTE + "," + _prepared_from("ingested", "landed_prepared") + \
    " SELECT * FROM landed_prepared"

STREAMING_CLASS_WORD_COUNTS_SQL = "WITH " + LANDED_CTE + "," + _prepared_from("ingested", "landed_prepared") + """,
landed_tokens AS (
  SELECT category, target, unnest(string_split(cleanedReview, ' ')) AS word
  FROM landed_prepared WHERE cleanedReview IS NOT NULL
)
SELECT category, word, count(*)::BIGINT AS c, count_if(target)::BIGINT AS c_pos, count_if(NOT target)::BIGINT AS c_neg
FROM landed_tokens GROUP BY category, word
"""

PREDICT_LANDED_REVIEWS_SQL = LEXICON_CHAIN + "," + LANDED_CTE + f""",
landed_scored_tokens AS (
  SELECT source_file, line_no, category, concat_ws('-', asin, reviewerID) AS reviewID, overall,
         unnest(string_split({_clean('reviewText')}, ' ')) AS word
  FROM ingested WHERE reviewText IS NOT NULL
)
SELECT t.source_file, t.line_no, t.category, t.reviewID, t.overall, sum(l.score) AS review_score,
       sum(l.score) >= 0 AS pred
FROM landed_scored_tokens t JOIN lexicon l ON t.category = l.category AND t.word = l.word
WHERE t.word <> '' AND l.score IS NOT NULL
GROUP BY t.source_file, t.line_no, t.category, t.reviewID, t.overall
"""

STREAMING_PREDICT_LANDED_REVIEWS_SQL = PREDICT_LANDED_REVIEWS_SQL

INCREMENTAL_LEXICON_UPDATE_SQL = (
    "WITH " + LANDED_CTE + "," + _prepared_from("ingested", "landed_prepared") + ","
    + SPLIT_CTE.replace(
        "train AS (SELECT * FROM split_rows WHERE split = 'train')",
        "train AS (SELECT category, target, cleanedReview FROM split_rows WHERE split = 'train' "
        "UNION ALL SELECT category, target, cleanedReview FROM landed_prepared)")
    + _lexicon_ctes(None) + " SELECT category, word, score FROM lexicon")

PRIOR_SENSITIVITY_SQL = f"""
SELECT review_category, lexicon_category, review_set, o.accuracy AS accuracy_observed,
       b.accuracy AS accuracy_balanced,
       CASE WHEN o.tp + o.tn + o.fp + o.fn = 0 THEN NULL
            ELSE (o.tp + o.fp) / (o.tp + o.tn + o.fp + o.fn) END AS positive_share_observed,
       CASE WHEN b.tp + b.tn + b.fp + b.fn = 0 THEN NULL
            ELSE (b.tp + b.fp) / (b.tp + b.tn + b.fp + b.fn) END AS positive_share_balanced,
       b.accuracy - o.accuracy AS delta
FROM ({CROSS_DOMAIN_MATRIX_SQL}) o
FULL JOIN ({CROSS_DOMAIN_MATRIX_BALANCED_SQL}) b USING (review_category, lexicon_category, review_set)
"""

MISLEADING_WORDS_SQL = BALANCED_MATRIX_CHAIN + """,
wrong AS (
  SELECT review_category, reviewID, overall, pred FROM preds
  WHERE review_set = 'test' AND review_category = lexicon_category AND pred <> target
),
occurrences AS (
  SELECT w.review_category AS category, t.word, w.reviewID, w.overall, w.pred, l.score, count(*) AS times
  FROM wrong w JOIN review_tokens t USING (review_category, reviewID, overall)
  JOIN lexicon l ON l.category = w.review_category AND l.word = t.word
  WHERE t.review_set = 'test' AND t.word <> ''
  GROUP BY ALL
)
SELECT category, word, score, count_if(pred)::BIGINT AS fp_reviews,
       coalesce(score * sum(times) FILTER (pred), 0)::DOUBLE AS fp_score,
       count_if(NOT pred)::BIGINT AS fn_reviews, coalesce(score * sum(times) FILTER (NOT pred), 0)::DOUBLE AS fn_score
FROM occurrences GROUP BY category, word, score
"""

PAIRED_LEXICON_COMPARISON_SQL = BALANCED_MATRIX_CHAIN + """,
judged AS (
  SELECT review_category, reviewID, overall, lexicon_category, pred = target AS hit FROM preds WHERE review_set = 'test'
),
compared AS (
  SELECT o.review_category, x.lexicon_category AS other_category,
         count_if(o.hit AND x.hit)::BIGINT AS both_right, count_if(o.hit AND NOT x.hit)::BIGINT AS own_only,
         count_if(NOT o.hit AND x.hit)::BIGINT AS other_only, count_if(NOT o.hit AND NOT x.hit)::BIGINT AS both_wrong
  FROM judged o JOIN judged x USING (review_category, reviewID, overall)
  WHERE o.lexicon_category = o.review_category
  GROUP BY ALL
)
SELECT r.category AS review_category, x.category AS other_category, coalesce(both_right, 0) AS both_right,
       coalesce(own_only, 0) AS own_only, coalesce(other_only, 0) AS other_only, coalesce(both_wrong, 0) AS both_wrong,
       CASE WHEN own_only + other_only > 0 THEN (own_only - other_only) ** 2 / (own_only + other_only) END AS statistic
FROM cats r JOIN cats x ON r.category <> x.category
LEFT JOIN compared c ON c.review_category = r.category AND c.other_category = x.category
"""

TRANSFER_VS_TRAINING_SIZE_SQL = f"""
WITH cells AS (
  SELECT *, 'observed' AS prior FROM ({CROSS_DOMAIN_MATRIX_SQL})
  UNION ALL SELECT *, 'balanced' FROM ({CROSS_DOMAIN_MATRIX_BALANCED_SQL})
),
means AS (
  SELECT lexicon_category, prior, avg(accuracy) FILTER (review_category <> lexicon_category) AS mean_other_accuracy
  FROM cells WHERE review_set = 'test' GROUP BY ALL
),
sized AS (
  SELECT m.*, coalesce(n_pos + n_neg, 0) AS training_reviews
  FROM means m LEFT JOIN ({CLASS_PRIORS_SQL}) p ON p.category = m.lexicon_category
),
lines AS (
  SELECT prior, regr_slope(mean_other_accuracy, ln(training_reviews)) AS slope,
         regr_intercept(mean_other_accuracy, ln(training_reviews)) AS intercept
  FROM sized WHERE mean_other_accuracy IS NOT NULL GROUP BY prior HAVING count(DISTINCT training_reviews) > 1
),
expected AS (
  SELECT s.*, CASE WHEN training_reviews > 0 THEN intercept + slope * ln(training_reviews) END AS expected_accuracy
  FROM sized s LEFT JOIN lines USING (prior)
)
SELECT lexicon_category, prior, training_reviews, mean_other_accuracy, expected_accuracy,
       mean_other_accuracy - expected_accuracy AS residual
FROM expected
"""

LEXICON_STABILITY_SQL = f"""
WITH seeded AS (
  {' UNION ALL '.join(f"SELECT * FROM ({LEXICON_SQL.replace('42:', f'{seed}:')})" for seed in range(42, 47))}
)
SELECT category, word, count(*)::BIGINT AS lexicons, avg(score) AS mean_score, min(score) AS min_score,
       max(score) AS max_score, CASE WHEN stddev_pop(score) < 1e-9 THEN 0 ELSE stddev_pop(score) END AS stddev_score,
       min(score) > -1e-9 OR max(score) <= -1e-9 AS same_sign
FROM seeded WHERE word <> '' GROUP BY category, word
"""

TRAIN_CTE = "train AS (SELECT * FROM split_rows WHERE split = 'train')"


def _training_set_counts(prior: str, p_pos: str | None) -> str:
    """Confusion counts under lexicons that are named by category and training set."""
    named = """own AS (SELECT * FROM split_rows WHERE split = 'train'),
named AS (SELECT DISTINCT category FROM prepared),
train AS (
  SELECT n.category || '/' || s.name AS category, t.* EXCLUDE (category)
  FROM named n, (VALUES ('own'), ('all'), ('others')) s(name), own t
  WHERE s.name = 'all' OR (s.name = 'own') = (t.category = n.category)
)"""
    return "WITH " + SPLIT_CTE.replace(TRAIN_CTE, named) + _lexicon_ctes(p_pos) + f""",
scored AS (
  SELECT t.category, split_part(l.category, '/', 2) AS training_set, t.reviewID, t.overall, t.target, sum(l.score) >= 0 AS pred
  FROM (SELECT category, reviewID, overall, target, unnest(string_split(cleanedReview, ' ')) AS word
        FROM split_rows WHERE split = 'test' AND cleanedReview IS NOT NULL) t
  JOIN lexicon l ON l.word = t.word AND split_part(l.category, '/', 1) = t.category
  WHERE t.word <> '' AND l.score IS NOT NULL GROUP BY ALL
)
SELECT n.category, '{prior}' AS prior, s.name AS training_set,
       count(*) FILTER (target AND pred)::BIGINT AS tp, count(*) FILTER (NOT target AND NOT pred)::BIGINT AS tn,
       count(*) FILTER (NOT target AND pred)::BIGINT AS fp, count(*) FILTER (target AND NOT pred)::BIGINT AS fn
FROM named n CROSS JOIN (VALUES ('own'), ('all'), ('others')) s(name)
LEFT JOIN scored r ON r.category = n.category AND r.training_set = s.name
GROUP BY ALL"""


GENERAL_VS_DOMAIN_LEXICON_SQL = f"""
WITH cells AS (
  SELECT * FROM ({_training_set_counts('observed', None)})
  UNION ALL SELECT * FROM ({_training_set_counts('balanced', '0.5')})
),
rates AS (
  SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) END AS accuracy
  FROM cells
)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM rates
"""

LEXICON_AGING_SQL = f"""
WITH dated AS (
  SELECT category, concat_ws('-', asin, reviewerID) AS reviewID, overall, {_clean('reviewText')} AS cleanedReview,
         overall > 3 AS target, unixReviewTime < epoch(TIMESTAMP '2012-01-01') AS early,
         year(make_timestamp(unixReviewTime * 1000000))::INTEGER AS year
  FROM reviews WHERE overall IS NOT NULL AND overall <> 3 AND unixReviewTime IS NOT NULL
),
train AS (SELECT * FROM dated WHERE early)""" + _lexicon_ctes("0.5") + """,
later_tokens AS (
  SELECT category, year, reviewID, overall, target, unnest(string_split(cleanedReview, ' ')) AS word
  FROM dated WHERE NOT early AND cleanedReview IS NOT NULL
),
matched AS (
  SELECT t.*, l.score FROM later_tokens t LEFT JOIN lexicon l USING (category, word) WHERE t.word <> ''
),
judged AS (
  SELECT category, year, reviewID, overall, target, sum(score) >= 0 AS pred FROM matched WHERE score IS NOT NULL GROUP BY ALL
),
counts AS (
  SELECT category, year, count_if(target AND pred)::BIGINT AS tp, count_if(NOT target AND NOT pred)::BIGINT AS tn,
         count_if(NOT target AND pred)::BIGINT AS fp, count_if(target AND NOT pred)::BIGINT AS fn
  FROM judged GROUP BY ALL
),
coverage AS (SELECT category, year, count(*)::BIGINT AS tokens, count(score) / count(*) AS coverage FROM matched GROUP BY ALL)
SELECT category, year, coalesce(tp, 0) AS tp, coalesce(tn, 0) AS tn, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn,
       (tp + tn) / (tp + tn + fp + fn) AS accuracy, coalesce(tokens, 0) AS tokens, coverage
FROM (SELECT DISTINCT category, year FROM dated WHERE NOT early) LEFT JOIN counts USING (category, year)
LEFT JOIN coverage USING (category, year)
"""


def _association(a: str, b: str, c: str, d: str) -> str:
    """The likelihood ratio statistic of the table ``(a, b), (c, d)``."""
    total = f"({a} + {b} + {c} + {d})::DOUBLE"
    cells = [(a, f"({a} + {b})", f"({a} + {c})"), (b, f"({a} + {b})", f"({b} + {d})"),
             (c, f"({c} + {d})", f"({a} + {c})"), (d, f"({c} + {d})", f"({b} + {d})")]
    return "2 * (" + " + ".join(f"CASE WHEN {o} > 0 THEN {o} * ln({o} * {total} / ({row}::DOUBLE * {column})) ELSE 0 END" for o, row, column in cells) + ")"


TELLING_PHRASES_SQL = "WITH " + SPLIT_CTE + f""",
texts AS (SELECT category, target, string_split(cleanedReview, ' ') AS words FROM train WHERE cleanedReview IS NOT NULL),
tokens AS (SELECT category, target, unnest(words) AS word FROM texts),
counts AS (SELECT category, word, count_if(target) AS pos, count_if(NOT target) AS neg FROM tokens GROUP BY ALL),
pairs AS (
  SELECT category, target, unnest(words[1:-2]) AS first_word, unnest(words[2:]) AS second_word FROM texts WHERE len(words) > 1
),
counted AS (
  SELECT category, first_word, second_word, count_if(target)::BIGINT AS n_pos, count_if(NOT target)::BIGINT AS n_neg FROM pairs
  WHERE first_word <> '' AND second_word <> '' AND first_word <> second_word GROUP BY ALL HAVING count(*) >= 10
),
compared AS (
  SELECT p.*, a.pos - n_pos AS a_pos, a.neg - n_neg AS a_neg, b.pos - n_pos AS b_pos, b.neg - n_neg AS b_neg
  FROM counted p JOIN counts a ON a.category = p.category AND a.word = first_word
                 JOIN counts b ON b.category = p.category AND b.word = second_word
)
SELECT category, first_word, second_word, n_pos, n_neg,
       least({_association('n_pos', 'n_neg', 'a_pos', 'a_neg')}, {_association('n_pos', 'n_neg', 'b_pos', 'b_neg')}) AS statistic
FROM compared WHERE a_pos + a_neg > 0 AND b_pos + b_neg > 0
  AND sign(n_pos * a_neg - a_pos * n_neg) = sign(n_pos * b_neg - b_pos * n_neg) AND n_pos * a_neg <> a_pos * n_neg
"""

WORD_SENTIMENT_CHANGES_SQL = f"""
WITH {PREPARED_CTE.replace("overall > 3 AS target", "overall > 3 AS target, unixReviewTime")},
words AS (
  SELECT category, target, date_trunc('month', epoch_ms(unixReviewTime * 1000))::DATE AS month,
         unnest(list_distinct(string_split(cleanedReview, ' '))) AS word
  FROM prepared WHERE unixReviewTime IS NOT NULL AND cleanedReview IS NOT NULL
),
monthly AS (
  SELECT category, word, month, count_if(target) AS pos, count_if(NOT target) AS neg FROM words WHERE word <> '' GROUP BY ALL
),
cuts AS (
  SELECT category, word, month, sum(pos) OVER earlier AS a, sum(neg) OVER earlier AS b,
         sum(pos) OVER whole - sum(pos) OVER earlier AS c, sum(neg) OVER whole - sum(neg) OVER earlier AS d
  FROM monthly
  WINDOW whole AS (PARTITION BY category, word),
         earlier AS (PARTITION BY category, word ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
valued AS (SELECT *, {_association('a', 'b', 'c', 'd')} AS value FROM cuts WHERE a IS NOT NULL),
best AS (
  SELECT * FROM (SELECT *, max(value) OVER (PARTITION BY category, word) AS highest FROM valued) WHERE value >= highest - 1e-9
  QUALIFY row_number() OVER (PARTITION BY category, word ORDER BY month) = 1
)
SELECT category, word, month AS change_month, a / (a + b) AS share_before, c / (c + d) AS share_after,
       CASE WHEN value < 1e-9 THEN 0 ELSE value END AS statistic, value >= 30 AS changed
FROM best
"""
