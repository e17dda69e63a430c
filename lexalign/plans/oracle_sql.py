"""DuckDB SQL stating what the jobs return, one constant per result.

Each constant runs over views named after the tables and yields the job's columns.  The tests
compare every job with its SQL on the small table folders.
"""

from __future__ import annotations

from lexalign.plans.sql_common import (
    PHRASES_CTE,
    SENTENCES_CTE,
    batched_scores_ctes,
    lower_sql,
    matches_with_keys_sql,
    normalize_sql,
    split_sql,
    terms_sql,
    WHITESPACE_SQL,
)

BATCH = "sentence_ord // 5000"
RANK = "sentence_ord % 5000 + 1"

NORMALIZED_TEXT_SQL = f"""
SELECT export_pos, report_oid, {normalize_sql('text')} AS text_norm
FROM threat_reports WHERE text IS NOT NULL
"""

REPORT_SENTENCES_SQL = f"""
WITH {SENTENCES_CTE}
SELECT sentence_ord, export_pos, position, report_id, sentence FROM sentences
"""

SENTENCE_BATCHES_SQL = f"""
WITH {SENTENCES_CTE}
SELECT sentence_ord, CAST({BATCH} AS BIGINT) AS batch_id, CAST({RANK} AS BIGINT) AS rank, report_id
FROM sentences
"""

BATCH_CONTEXT_SQL = f"""
WITH {SENTENCES_CTE},
b AS (SELECT *, {BATCH} AS batch_id FROM sentences)
SELECT m.sentence_ord,
       coalesce(string_agg(o.sentence, ' ' ORDER BY o.sentence_ord) FILTER (WHERE o.sentence_ord < m.sentence_ord), '') AS before,
       m.sentence,
       coalesce(string_agg(o.sentence, ' ' ORDER BY o.sentence_ord) FILTER (WHERE o.sentence_ord > m.sentence_ord), '') AS after
FROM b m LEFT JOIN b o ON o.batch_id = m.batch_id
     AND o.sentence_ord BETWEEN m.sentence_ord - 2 AND m.sentence_ord + 2 AND o.sentence_ord <> m.sentence_ord
GROUP BY m.sentence_ord, m.sentence
"""

REPORT_PROFILE_SQL = f"""
SELECT export_pos, publisher, CAST(length(text) AS BIGINT) AS n_chars,
       CAST(coalesce(len({split_sql(normalize_sql('text'))}), 0) AS BIGINT) AS n_sentences,
       CAST(coalesce(len({terms_sql(lower_sql('text'))}), 0) AS BIGINT) AS n_terms
FROM threat_reports
"""

LOWERED_PHRASES_SQL = f"""
WITH {PHRASES_CTE}
SELECT phrase_row, label_tec, sentence FROM phrases
"""

SENTENCE_TERM_COUNTS_SQL = f"""
WITH {SENTENCES_CTE},
{PHRASES_CTE}
SELECT 'sentence' AS side, sentence_ord AS row_id, term, count(*) AS tf
FROM (SELECT sentence_ord, unnest({terms_sql('sentence')}) AS term FROM sentences) GROUP BY ALL
UNION ALL
SELECT 'phrase' AS side, phrase_row AS row_id, term, count(*) AS tf
FROM (SELECT phrase_row, unnest({terms_sql('sentence')}) AS term FROM phrases) GROUP BY ALL
"""

TOP_TERMS_SQL = f"""
WITH {SENTENCES_CTE},
tf AS (SELECT sentence_ord, term, count(*) AS tf
       FROM (SELECT sentence_ord, unnest({terms_sql('sentence')}) AS term FROM sentences) GROUP BY ALL),
agg AS (SELECT term, count(*) AS df, sum(tf) AS total_tf FROM tf GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY df DESC, term) AS BIGINT) AS position, term,
       CAST(df AS BIGINT) AS df, CAST(total_tf AS BIGINT) AS total_tf
FROM agg ORDER BY df DESC, term LIMIT 100
"""

BATCH_WORKLOAD_SQL = f"""
WITH {SENTENCES_CTE},
{PHRASES_CTE}
SELECT CAST({BATCH} AS BIGINT) AS batch_id, count(*) AS n_sentences,
       count(DISTINCT export_pos) AS n_report_rows,
       CAST(sum(CASE WHEN len({terms_sql('sentence')}) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_without_terms,
       count(*) + (SELECT count(*) FROM phrases) AS n_corpus
FROM sentences GROUP BY 1
"""

BATCH_DOCUMENT_FREQUENCIES_SQL = f"""
WITH {batched_scores_ctes(BATCH)}
SELECT CAST(batch_id AS BIGINT) AS batch_id, term, CAST(df AS BIGINT) AS df, CAST(n AS BIGINT) AS n FROM dfs
"""

BATCH_IDF_SQL = f"""
WITH {batched_scores_ctes(BATCH)}
SELECT CAST(batch_id AS BIGINT) AS batch_id, term, idf FROM dfs
"""

BATCH_WEIGHTS_SQL = f"""
WITH {batched_scores_ctes(BATCH)}
SELECT CAST(batch_id AS BIGINT) AS batch_id, 'sentence' AS side, sentence_ord AS row_id, term, w AS weight FROM s_w
UNION ALL
SELECT CAST(batch_id AS BIGINT) AS batch_id, 'phrase' AS side, phrase_row AS row_id, term, w AS weight FROM p_w
"""

KEYED_MATCHES_SQL = matches_with_keys_sql(BATCH, RANK, "batch")
MATCH_COLUMNS = (
    "label_tec, original_phrase, before, matching_report_sentence, after, report_id, rank, cosine_score"
)
BATCHED_MATCHES_SQL = f"SELECT {MATCH_COLUMNS} FROM ({KEYED_MATCHES_SQL})"
CORPUS_IDF_MATCHES_SQL = matches_with_keys_sql("0", "sentence_ord + 1", "corpus")
REPORT_CONTEXT_MATCHES_SQL = matches_with_keys_sql(BATCH, RANK, "report")

CORPUS_PAIRS_SQL = f"""
WITH {batched_scores_ctes('0')}
SELECT phrase_row, sentence_ord, cosine_score FROM scores WHERE cosine_score >= 0.7 - 1e-9
"""

ORDERED_MATCHES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY batch_id, phrase_row, rank) AS BIGINT) AS out_pos, {MATCH_COLUMNS}
FROM ({KEYED_MATCHES_SQL})
"""

LABEL_SUMMARY_SQL = f"""
SELECT label_tec, count(*) AS n_matches, count(DISTINCT sentence_ord) AS n_sentences,
       count(DISTINCT report_id) AS n_reports, max(cosine_score) AS max_score
FROM ({KEYED_MATCHES_SQL}) GROUP BY label_tec
"""

REPORT_LABEL_PROFILE_SQL = f"""
SELECT report_id, label_tec, count(*) AS n_matches, count(DISTINCT sentence_ord) AS n_sentences,
       max(cosine_score) AS max_score
FROM ({KEYED_MATCHES_SQL}) GROUP BY report_id, label_tec
"""

LABEL_PAIRS_SQL = f"""
WITH m AS (SELECT DISTINCT report_id, label_tec FROM ({KEYED_MATCHES_SQL}) WHERE label_tec IS NOT NULL)
SELECT a.label_tec AS label_a, b.label_tec AS label_b, count(*) AS n_reports
FROM m a JOIN m b ON a.report_id = b.report_id AND a.label_tec < b.label_tec
GROUP BY 1, 2
"""

PUBLISHER_LABEL_SQL = f"""
SELECT r.publisher, m.label_tec, count(*) AS n_matches, count(DISTINCT m.report_id) AS n_reports
FROM ({KEYED_MATCHES_SQL}) m JOIN threat_reports r USING (export_pos)
GROUP BY r.publisher, m.label_tec
"""

UNMATCHED_PHRASES_SQL = f"""
SELECT phrase_row, label_tec, sentence FROM attack_phrases
WHERE sentence IS NOT NULL AND phrase_row NOT IN (SELECT phrase_row FROM ({KEYED_MATCHES_SQL}))
"""

THRESHOLD_COUNTS_SQL = f"""
WITH {batched_scores_ctes(BATCH)},
t AS (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS threshold)
SELECT t.threshold, count(s.sentence_ord) AS n_matches, count(DISTINCT s.sentence_ord) AS n_sentences,
       count(DISTINCT p.label_tec) AS n_labels
FROM t LEFT JOIN scores s ON s.cosine_score >= t.threshold - 1e-9
LEFT JOIN phrases p ON p.phrase_row = s.phrase_row
GROUP BY t.threshold
"""

SCORE_HISTOGRAM_SQL = f"""
WITH {batched_scores_ctes(BATCH)}
SELECT CASE WHEN cosine_score >= 1 - 1e-9 THEN 1.0 ELSE floor((cosine_score + 1e-9) * 20) / 20 END AS bin_start,
       count(*) AS n_pairs
FROM scores WHERE cosine_score > 1e-12 GROUP BY 1
"""

CHANGE_EVENTS_CTE = """
events AS (
    SELECT * EXCLUDE (rn, n_deliveries), n_deliveries FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY arrival_time) AS rn,
               count(*) OVER (PARTITION BY change_id) AS n_deliveries
        FROM report_changes) WHERE rn = 1
)"""

FIRST_DELIVERIES_SQL = f"""
WITH {CHANGE_EVENTS_CTE}
SELECT change_id, report_oid, op, event_time, arrival_time, text, hashes, ip_addrs, domains, url,
       publisher, CAST(n_deliveries AS BIGINT) AS n_deliveries
FROM events
"""

LATE_EVENTS_SQL = f"""
WITH {CHANGE_EVENTS_CTE}
SELECT change_id, report_oid, op, event_time, arrival_time,
       (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM events WHERE (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 > 3600
"""


def merged_state_sql(as_of: str | None) -> str:
    cut = f"WHERE event_time <= TIMESTAMPTZ '{as_of}+00'" if as_of else ""
    return f"""
WITH {CHANGE_EVENTS_CTE},
applied AS (SELECT * FROM events {cut}),
last_event AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_oid ORDER BY event_time DESC, change_id DESC) AS rn
                   FROM applied) WHERE rn = 1
),
start AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_oid ORDER BY export_pos DESC) AS rn
                   FROM threat_reports) WHERE rn = 1
)
SELECT coalesce(s.report_oid, e.report_oid) AS report_oid,
       CASE WHEN e.report_oid IS NULL THEN s.text ELSE e.text END AS text,
       CASE WHEN e.report_oid IS NULL THEN s.hashes ELSE e.hashes END AS hashes,
       CASE WHEN e.report_oid IS NULL THEN s.ip_addrs ELSE e.ip_addrs END AS ip_addrs,
       CASE WHEN e.report_oid IS NULL THEN s.domains ELSE e.domains END AS domains,
       CASE WHEN e.report_oid IS NULL THEN s.url ELSE e.url END AS url,
       CASE WHEN e.report_oid IS NULL THEN s.publisher ELSE e.publisher END AS publisher,
       s.published_at, e.event_time AS updated_at
FROM start s FULL OUTER JOIN last_event e ON s.report_oid = e.report_oid
WHERE e.report_oid IS NULL OR e.op <> 'delete'
"""


MERGED_STATE_SQL = merged_state_sql(None)
STATE_AS_OF_SQL = (
    "SELECT report_oid, text, hashes, ip_addrs, domains, url, publisher, updated_at FROM ("
    + merged_state_sql("2026-06-15 00:00:00")
    + ")"
)

DELETED_DOCUMENTS_SQL = f"""
WITH {CHANGE_EVENTS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY report_oid ORDER BY event_time DESC, change_id DESC) AS rn,
                  count(*) OVER (PARTITION BY report_oid) AS n_events FROM events)
SELECT report_oid, event_time AS deleted_at,
       report_oid IN (SELECT report_oid FROM threat_reports) AS in_dump, CAST(n_events AS BIGINT) AS n_events
FROM ranked WHERE rn = 1 AND op = 'delete'
"""

ORPHAN_EVENTS_SQL = f"""
WITH {CHANGE_EVENTS_CTE}
SELECT e.change_id, e.report_oid, e.op, e.event_time FROM events e
WHERE e.op IN ('update', 'replace', 'delete')
  AND e.report_oid NOT IN (SELECT report_oid FROM threat_reports)
  AND NOT EXISTS (SELECT 1 FROM events i WHERE i.op = 'insert' AND i.report_oid = e.report_oid
                  AND (i.event_time < e.event_time OR (i.event_time = e.event_time AND i.change_id < e.change_id)))
"""

PUBLISHER_STATE_SQL = f"""
WITH m AS ({MERGED_STATE_SQL})
SELECT publisher, count(*) AS n_documents, count(updated_at) AS n_changed,
       count(*) / (SELECT count(*) FROM m) AS share
FROM m GROUP BY publisher
"""

LATEST_VERSIONS_SQL = """
SELECT * EXCLUDE (rn, n_versions), CAST(n_versions AS BIGINT) AS n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY report_oid ORDER BY fetched_at DESC, export_pos DESC) AS rn,
           count(*) OVER (PARTITION BY report_oid) AS n_versions
    FROM threat_reports) WHERE rn = 1
"""


def _indicator_rows(keep: str) -> str:
    parts = []
    for kind, col in (("hash", "hashes"), ("ip", "ip_addrs"), ("domain", "domains")):
        parts.append(
            f"SELECT {keep}, '{kind}' AS kind, replace(lower(trim(v, {WHITESPACE_SQL})), '[.]', '.') AS value "
            f"FROM (SELECT {keep}, unnest({col}) AS v FROM threat_reports)"
        )
    return " UNION ALL ".join(parts)


INDICATOR_INDEX_SQL = f"""
SELECT report_oid, kind, value, count(DISTINCT export_pos) AS n_rows
FROM ({_indicator_rows('report_oid, export_pos')}) WHERE value IS NOT NULL AND value <> ''
GROUP BY ALL
"""

INDICATOR_COUNTS_SQL = f"""
SELECT kind, value, count(DISTINCT report_oid) AS n_reports, count(DISTINCT publisher) AS n_publishers,
       min(published_at) AS first_published
FROM ({_indicator_rows('report_oid, publisher, published_at')}) WHERE value IS NOT NULL AND value <> ''
GROUP BY ALL
"""

EXACT_DUPLICATES_SQL = f"""
WITH n AS (SELECT export_pos, report_oid, {normalize_sql('text')} AS t FROM threat_reports WHERE text IS NOT NULL)
SELECT md5(t) AS text_md5, count(*) AS n_rows, list_sort(list(DISTINCT report_oid)) AS report_oids,
       min(export_pos) AS first_pos
FROM n WHERE t <> '' GROUP BY t HAVING count(DISTINCT report_oid) >= 2
"""


def _render(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN '[]' ELSE '[' || array_to_string("
        f"list_transform({col}, lambda x: CASE WHEN x IS NULL THEN 'None' ELSE '''' || x || '''' END), ', ') || ']' END"
    )


RENDERED_LISTS_SQL = f"""
SELECT export_pos, {_render('hashes')} AS hashes, {_render('ip_addrs')} AS ip_addrs, {_render('domains')} AS domains
FROM threat_reports
"""

PROJECTED_FIELDS_SQL = """
SELECT export_pos, report_oid AS _id, coalesce(replace(text, chr(10), ' '), '') AS text,
       coalesce(hashes, []::VARCHAR[]) AS hashes, coalesce(ip_addrs, []::VARCHAR[]) AS ip_addrs,
       coalesce(domains, []::VARCHAR[]) AS domains, coalesce(url, '') AS url
FROM threat_reports
"""

EXPORTED_FILE_SQL = f"""
SELECT export_pos, replace(report_oid, '\\', '\\\\') AS _id,
       replace(coalesce(replace(text, chr(10), ' '), ''), '\\', '\\\\') AS text,
       replace({_render('hashes')}, '\\', '\\\\') AS hashes,
       replace({_render('ip_addrs')}, '\\', '\\\\') AS ip_addrs,
       replace({_render('domains')}, '\\', '\\\\') AS domains,
       replace(coalesce(url, ''), '\\', '\\\\') AS url
FROM threat_reports
"""

FILE_DUPLICATES_SQL = """
SELECT md5(content) AS md5, count(*) AS n_files, min(file_id) AS keep_file_id, list_sort(list(file_id)) AS file_ids
FROM report_files WHERE octet_length(content) > 0 GROUP BY md5(content) HAVING count(*) >= 2
"""

FILE_QUARANTINE_SQL = """
SELECT file_id, path, length, reason FROM (
    SELECT file_id, path, length,
           CASE WHEN length = 0 THEN 'empty'
                WHEN NOT starts_with(hex(content), '255044462D') THEN 'not_pdf'
                WHEN NOT regexp_matches(right(hex(content), 2048), '^(..)*?2525454F46') THEN 'truncated'
           END AS reason
    FROM report_files) WHERE reason IS NOT NULL
"""

HOURLY_CHANGES_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, op,
       count(DISTINCT change_id) AS n_events, count(DISTINCT report_oid) AS n_reports
FROM report_changes GROUP BY 1, 2
"""

PUBLISHER_TERM_COUNTS_SQL = f"""
WITH {CHANGE_EVENTS_CTE}
SELECT publisher, count(*) AS n_events, CAST(sum(len({terms_sql(lower_sql('text'))})) AS BIGINT) AS n_terms
FROM events WHERE op IN ('insert', 'update', 'replace') AND text IS NOT NULL GROUP BY publisher
"""

SAMPLE_MATCHES_TWICE_SQL = f"SELECT * FROM ({BATCHED_MATCHES_SQL}) UNION ALL SELECT * FROM ({BATCHED_MATCHES_SQL})"


def _as_exported(col: str) -> str:
    return f"replace(replace({col}, chr(10), ' '), chr(92), chr(92) || chr(92)) AS {col}"


# The batched matches as the file chain produces them: report text went through the exported
# file, where line feeds became spaces and each backslash was written twice.
EXPORTED_COLLECTION_MATCHES_SQL = f"""
SELECT label_tec, original_phrase, {_as_exported('before')}, {_as_exported('matching_report_sentence')},
       {_as_exported('after')}, report_id, rank, cosine_score
FROM ({BATCHED_MATCHES_SQL})
"""

# The best phrase of each matched sentence: highest score, ties within 1e-9 to the smallest row.
BEST_LABEL_SQL = f"""
WITH keyed AS ({KEYED_MATCHES_SQL}),
tops AS (SELECT sentence_ord, max(cosine_score) AS top, count(DISTINCT label_tec) AS n_labels
         FROM keyed GROUP BY sentence_ord),
best AS (SELECT k.sentence_ord, min(k.phrase_row) AS best_phrase_row, any_value(t.n_labels) AS n_labels
         FROM keyed k JOIN tops t USING (sentence_ord)
         WHERE k.cosine_score >= t.top - 1e-9 GROUP BY k.sentence_ord)
SELECT b.sentence_ord, k.report_id, b.best_phrase_row, k.label_tec AS best_label,
       k.cosine_score AS best_score, CAST(b.n_labels AS BIGINT) AS n_labels
FROM best b JOIN keyed k ON k.sentence_ord = b.sentence_ord AND k.phrase_row = b.best_phrase_row
"""

# The five highest-scoring sentences of each phrase among its non-zero batch scores.
TOP_SENTENCES_SQL = f"""
WITH {batched_scores_ctes(BATCH)},
ranked AS (
    SELECT phrase_row, sentence_ord, cosine_score,
           row_number() OVER (PARTITION BY phrase_row ORDER BY round(cosine_score, 9) DESC, sentence_ord) AS position
    FROM scores WHERE cosine_score > 0
)
SELECT r.phrase_row, CAST(r.position AS BIGINT) AS position, r.sentence_ord, s.report_id, r.cosine_score
FROM ranked r JOIN sentences s USING (sentence_ord) WHERE r.position <= 5
"""


def _whole_text_weights(docs: str) -> str:
    """CTEs ending in ``w(side, row_id, term, w)``: one TF-IDF corpus over ``docs(side, row_id, doc)``."""
    return f"""
docs AS ({docs}),
n_docs AS (SELECT count(*) AS n FROM docs),
tf AS (SELECT side, row_id, term, count(*) AS tf
       FROM (SELECT side, row_id, unnest({terms_sql('doc')}) AS term FROM docs) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
raw AS (SELECT t.side, t.row_id, t.term, t.tf * (ln((1 + n_docs.n) / (1 + d.df)) + 1) AS v
        FROM tf t JOIN df d USING (term), n_docs),
w AS (SELECT side, row_id, term, v / sqrt(sum(v * v) OVER (PARTITION BY side, row_id)) AS w FROM raw)"""


# Pairs of whole reports with cosine >= 0.9 in one corpus of all report rows.
REPORT_PAIRS_SQL = f"""
WITH {_whole_text_weights(f"SELECT 0 AS side, export_pos AS row_id, {normalize_sql('text')} AS doc FROM threat_reports WHERE text IS NOT NULL")},
pairs AS (
    SELECT a.row_id AS left_pos, b.row_id AS right_pos, sum(a.w * b.w) AS cosine_score
    FROM w a JOIN w b ON a.term = b.term AND a.row_id < b.row_id GROUP BY ALL
)
SELECT p.left_pos, p.right_pos, l.report_oid AS left_oid, r.report_oid AS right_oid, p.cosine_score
FROM pairs p JOIN threat_reports l ON l.export_pos = p.left_pos JOIN threat_reports r ON r.export_pos = p.right_pos
WHERE p.cosine_score >= 0.9 - 1e-9
"""

# Whole reports against phrases with cosine >= 0.3 in one corpus of reports and phrases.
REPORT_PHRASE_PAIRS_SQL = f"""
WITH {_whole_text_weights(
    f"SELECT 0 AS side, export_pos AS row_id, {normalize_sql('text')} AS doc FROM threat_reports WHERE text IS NOT NULL "
    f"UNION ALL SELECT 1 AS side, phrase_row AS row_id, {lower_sql('sentence')} AS doc FROM attack_phrases WHERE sentence IS NOT NULL"
)},
pairs AS (
    SELECT r.row_id AS export_pos, p.row_id AS phrase_row, sum(r.w * p.w) AS cosine_score
    FROM w r JOIN w p ON r.term = p.term AND r.side = 0 AND p.side = 1 GROUP BY ALL
)
SELECT x.export_pos, t.report_oid, x.phrase_row, a.label_tec, x.cosine_score
FROM pairs x JOIN threat_reports t USING (export_pos) JOIN attack_phrases a USING (phrase_row)
WHERE x.cosine_score >= 0.3 - 1e-9
"""

# Near-identical phrases (cosine >= 0.9 over a corpus of all phrases) whose labels differ.
CONFLICTING_PHRASES_SQL = f"""
WITH {_whole_text_weights(f"SELECT 1 AS side, phrase_row AS row_id, {lower_sql('sentence')} AS doc FROM attack_phrases WHERE sentence IS NOT NULL")},
pairs AS (
    SELECT a.row_id AS phrase_row_a, b.row_id AS phrase_row_b, sum(a.w * b.w) AS cosine_score
    FROM w a JOIN w b ON a.term = b.term AND a.row_id < b.row_id GROUP BY ALL
)
SELECT p.phrase_row_a, p.phrase_row_b, a.label_tec AS label_a, b.label_tec AS label_b, p.cosine_score
FROM pairs p JOIN attack_phrases a ON a.phrase_row = p.phrase_row_a JOIN attack_phrases b ON b.phrase_row = p.phrase_row_b
WHERE p.cosine_score >= 0.9 - 1e-9 AND a.label_tec IS NOT NULL AND b.label_tec IS NOT NULL
  AND upper(trim(a.label_tec, {WHITESPACE_SQL})) <> upper(trim(b.label_tec, {WHITESPACE_SQL}))
"""

# Pairs whose match at 0.7 differs between batch IDF (batches of 5000) and one corpus IDF.
IDF_SCOPE_CHANGES_SQL = f"""
SELECT phrase_row, sentence_ord, coalesce(b.cosine_score, 0.0) AS score_batched,
       coalesce(c.cosine_score, 0.0) AS score_corpus,
       coalesce(b.cosine_score, 0.0) >= 0.7 - 1e-9 AS matched_batched
FROM (WITH {batched_scores_ctes(BATCH)} SELECT phrase_row, sentence_ord, cosine_score FROM scores) b
FULL OUTER JOIN (WITH {batched_scores_ctes('0')} SELECT phrase_row, sentence_ord, cosine_score FROM scores) c
USING (phrase_row, sentence_ord)
WHERE (coalesce(b.cosine_score, 0.0) >= 0.7 - 1e-9) <> (coalesce(c.cosine_score, 0.0) >= 0.7 - 1e-9)
"""

# Batched matches per technique label and publication year of the matched report row.
TECHNIQUE_YEARS_SQL = f"""
SELECT k.label_tec, CAST(year(t.published_at) AS BIGINT) AS year, count(*) AS n_matches,
       count(DISTINCT k.export_pos) AS n_reports
FROM ({KEYED_MATCHES_SQL}) k JOIN threat_reports t USING (export_pos)
GROUP BY 1, 2
"""


def _matches_of_phrase_set(name: str) -> str:
    return KEYED_MATCHES_SQL.replace(
        "FROM attack_phrases WHERE sentence IS NOT NULL",
        f"FROM attack_phrases WHERE sentence IS NOT NULL AND phrase_set = '{name}'",
    )


# The batched match run per phrase set, each set its own corpus and IDF.
PHRASE_SET_MATCHES_SQL = " UNION ALL ".join(
    f"SELECT {MATCH_COLUMNS}, '{name}' AS phrase_set, phrase_row, sentence_ord FROM ({_matches_of_phrase_set(name)})"
    for name in ("primary", "secondary")
)

# The batched match over the documents whose last applied change set them (insert, update or
# replace), read in the order of that event; export_pos has no meaning there and is null.
CHANGED_DOCUMENTS = f"""(
    WITH {CHANGE_EVENTS_CTE},
    last_event AS (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_oid ORDER BY event_time DESC, change_id DESC) AS rn
                       FROM events) WHERE rn = 1
    )
    SELECT row_number() OVER (ORDER BY event_time, change_id) AS export_pos, report_oid, text
    FROM last_event WHERE op IN ('insert', 'update', 'replace')
)"""
REMATCHED_SQL = (
    "SELECT * REPLACE (CAST(NULL AS BIGINT) AS export_pos) FROM ("
    + KEYED_MATCHES_SQL.replace(
        "FROM threat_reports WHERE text IS NOT NULL", f"FROM {CHANGED_DOCUMENTS} WHERE text IS NOT NULL"
    )
    + ")"
)

# Word and punctuation tokens of every sentence.  The white space class is spelled out as the
# six characters that Spark's regular expressions treat as white space.
WORD_TOKENS_SQL = f"""
WITH {SENTENCES_CTE},
toks AS (
    SELECT sentence_ord,
           regexp_extract_all(sentence, '[\\p{{L}}\\p{{N}}_]+(?:[-.''][\\p{{L}}\\p{{N}}_]+)*|\\.\\.\\.|[^\\t\\n\\x0B\\f\\r \\p{{L}}\\p{{N}}_]') AS t
    FROM sentences
)
SELECT sentence_ord, CAST(i AS BIGINT) AS token_pos, t[i + 1] AS token FROM toks, range(len(t)) AS r(i)
"""
