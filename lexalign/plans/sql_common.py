"""Shared fragments of the DuckDB SQL that states what the jobs return.

The SQL runs over views named after the tables (``threat_reports``, ``attack_phrases``,
``report_changes``, ``report_files``).  It restates the job definitions independently of the
Spark code: lowercasing, stripping, the sentence rule and the term pattern are written out in
DuckDB's own functions.
"""

from __future__ import annotations

# The white space set stripped from both ends of report text, as DuckDB character codes.
WHITESPACE_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760] + list(
    range(8192, 8203)
) + [8232, 8233, 8239, 8287, 12288]
WHITESPACE_SQL = " || ".join(f"chr({c})" for c in WHITESPACE_CODES)

# DuckDB lowercases U+0130 to a plain 'i'; the full Unicode mapping gives 'i' and a combining
# dot above, so that one character is mapped first.
LOWER_SQL = "lower(replace({x}, chr(304), 'i' || chr(775)))"

ABBREVIATIONS = r"e\.g|i\.e|vs|mr|mrs|ms|dr|prof|inc|corp|ltd|co|u\.s|u\.k"

# The sentence rule in three steps: mark white space after a stop and its closing quotes or
# brackets, unmark stops that end an ellipsis, a single letter, a number or an abbreviation,
# then split at the remaining marks.
SPLIT_SQL = (
    "list_filter(string_split_regex(regexp_replace(regexp_replace({x}, "
    "'([.!?][\"'')\\]}}]{{0,3}})(\\s)', '\\1' || chr(1) || '\\2', 'g'), "
    "'((?:^|\\s)(?:\\p{{L}}|[0-9]{{1,20}}|" + ABBREVIATIONS + ")\\.|\\.\\.)\\x01', '\\1', 'g'), "
    "'\\x01\\s+'), lambda s: s <> '')"
)

TERMS_SQL = "regexp_extract_all({x}, '[\\p{{L}}\\p{{N}}_]{{2,}}')"


def lower_sql(x: str) -> str:
    return LOWER_SQL.format(x=x)


def normalize_sql(x: str) -> str:
    return f"trim({lower_sql(x)}, {WHITESPACE_SQL})"


def split_sql(x: str) -> str:
    return SPLIT_SQL.format(x=x)


def terms_sql(x: str) -> str:
    return TERMS_SQL.format(x=x)


# Every sentence of every report: sentence_ord, export_pos, position, report_id, sentence.
SENTENCES_CTE = f"""
split_reports AS (
    SELECT export_pos, report_oid, {split_sql(normalize_sql('text'))} AS pieces
    FROM threat_reports WHERE text IS NOT NULL
),
numbered_pieces AS (
    SELECT export_pos, report_oid AS report_id, CAST(i AS BIGINT) AS position, pieces[i + 1] AS sentence
    FROM split_reports, range(len(pieces)) AS r(i)
),
sentences AS (
    SELECT CAST(row_number() OVER (ORDER BY export_pos, position) - 1 AS BIGINT) AS sentence_ord,
           export_pos, position, report_id, sentence
    FROM numbered_pieces
)"""

# Phrases as matched: non-null sentence, lowercased.
PHRASES_CTE = f"""
phrases AS (
    SELECT phrase_row, label_tec, {lower_sql('sentence')} AS sentence
    FROM attack_phrases WHERE sentence IS NOT NULL
)"""


def batched_scores_ctes(batch: str) -> str:
    """CTEs ending in ``scores(batch_id, phrase_row, sentence_ord, cosine_score)``.

    ``batch`` is a SQL expression of ``sentence_ord`` giving the batch id.
    """
    return f"""
{SENTENCES_CTE},
{PHRASES_CTE},
batched AS (SELECT *, {batch} AS batch_id FROM sentences),
n_phrases AS (SELECT count(*) AS p FROM phrases),
sizes AS (SELECT batch_id, count(*) + (SELECT p FROM n_phrases) AS n FROM batched GROUP BY batch_id),
s_terms AS (
    SELECT batch_id, sentence_ord, term, count(*) AS tf
    FROM (SELECT batch_id, sentence_ord, unnest({terms_sql('sentence')}) AS term FROM batched)
    GROUP BY ALL
),
p_terms AS (
    SELECT phrase_row, term, count(*) AS tf
    FROM (SELECT phrase_row, unnest({terms_sql('sentence')}) AS term FROM phrases)
    GROUP BY ALL
),
p_df AS (SELECT term, count(*) AS pdf FROM p_terms GROUP BY term),
s_df AS (SELECT batch_id, term, count(*) AS sdf FROM s_terms GROUP BY ALL),
vocab AS (
    SELECT z.batch_id, v.term FROM sizes z, (SELECT term FROM p_df) v
    UNION SELECT batch_id, term FROM s_df
),
dfs AS (
    SELECT v.batch_id, v.term, coalesce(s.sdf, 0) + coalesce(p.pdf, 0) AS df, z.n,
           ln((1 + z.n) / (1 + coalesce(s.sdf, 0) + coalesce(p.pdf, 0))) + 1 AS idf
    FROM vocab v JOIN sizes z USING (batch_id)
    LEFT JOIN s_df s USING (batch_id, term) LEFT JOIN p_df p USING (term)
),
s_raw AS (SELECT t.batch_id, t.sentence_ord, t.term, t.tf * d.idf AS v FROM s_terms t JOIN dfs d USING (batch_id, term)),
s_w AS (SELECT batch_id, sentence_ord, term, v / sqrt(sum(v * v) OVER (PARTITION BY batch_id, sentence_ord)) AS w FROM s_raw),
p_raw AS (SELECT z.batch_id, t.phrase_row, t.term, t.tf * d.idf AS v FROM p_terms t, sizes z JOIN dfs d ON d.batch_id = z.batch_id WHERE d.term = t.term),
p_w AS (SELECT batch_id, phrase_row, term, v / sqrt(sum(v * v) OVER (PARTITION BY batch_id, phrase_row)) AS w FROM p_raw),
scores AS (
    SELECT s.batch_id, p.phrase_row, s.sentence_ord, sum(s.w * p.w) AS cosine_score
    FROM s_w s JOIN p_w p USING (batch_id, term) GROUP BY ALL
)"""


def matches_with_keys_sql(batch: str, rank: str, context_scope: str, threshold: float = 0.7) -> str:
    """SQL for the keyed match rows at ``threshold`` with two sentences of context."""
    same = {"batch": "o.batch_id = m.batch_id", "report": "o.export_pos = m.export_pos", "corpus": "TRUE"}[
        context_scope
    ]
    return f"""
WITH {batched_scores_ctes(batch)},
hits AS (SELECT * FROM scores WHERE cosine_score >= {threshold} - 1e-9),
ctx AS (
    SELECT m.sentence_ord,
           coalesce(string_agg(o.sentence, ' ' ORDER BY o.sentence_ord) FILTER (WHERE o.sentence_ord < m.sentence_ord), '') AS before,
           coalesce(string_agg(o.sentence, ' ' ORDER BY o.sentence_ord) FILTER (WHERE o.sentence_ord > m.sentence_ord), '') AS after
    FROM (SELECT DISTINCT sentence_ord FROM hits) h
    JOIN batched m ON m.sentence_ord = h.sentence_ord
    LEFT JOIN batched o ON o.sentence_ord BETWEEN m.sentence_ord - 2 AND m.sentence_ord + 2
         AND o.sentence_ord <> m.sentence_ord AND {same}
    GROUP BY m.sentence_ord
)
SELECT p.label_tec, p.sentence AS original_phrase, c.before, s.sentence AS matching_report_sentence,
       c.after, s.report_id, CAST({rank} AS BIGINT) AS rank, h.cosine_score,
       h.phrase_row, h.sentence_ord, CAST(s.batch_id AS BIGINT) AS batch_id, s.export_pos
FROM hits h JOIN batched s USING (sentence_ord) JOIN phrases p USING (phrase_row) JOIN ctx c USING (sentence_ord)
"""
