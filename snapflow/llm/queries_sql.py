"""Brute-force reference SQL over the same tables, for the corpus queries DuckDB can express."""

from string import ascii_lowercase, ascii_uppercase

from snapflow.llm.license_templates import BASE_PHRASES, LICENSE_TEMPLATES
from snapflow.llm.queries import URL_RULES


def _lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _license_words(text: str) -> str:
    return rf"regexp_extract_all({_lower(text)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, first(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
WINDOW ranked AS (PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id)"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, md5(string_agg(word, ' ') OVER ahead), NULL) AS digest
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
firsts AS (SELECT digest, min(doc_id) AS first_id FROM windows GROUP BY ALL),
judged AS (
    SELECT *, bool_or(first_id < doc_id) OVER behind IS TRUE AS removed
    FROM windows LEFT JOIN firsts USING (digest)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY ALL"""

_TEMPLATES = ", ".join(
    f"('{tmpl.label}', $${tmpl.wording}$$, {tmpl.containment or 'NULL'}, {tmpl in BASE_PHRASES})"
    for tmpl in LICENSE_TEMPLATES
)

LICENSE_MENTIONS = f"""
WITH split AS (SELECT doc_id, {_license_words("coalesce(text, '')")} AS words FROM documents),
templates AS (
    SELECT *, {_license_words("wording")} AS wanted, max(len(wanted)) OVER () AS longest
    FROM (VALUES {_TEMPLATES}) t(label, wording, least_share, is_base)),
matches AS (
    SELECT doc_id, label, is_base, 1::DOUBLE AS containment,
           unnest([place FOR place IN range(len(words))
                   IF words[place + 1 : place + len(wanted)] = wanted]) AS word
    FROM split, templates WHERE least_share IS NULL AND list_has_all(words, wanted)
    UNION ALL
    SELECT doc_id, label, is_base,
           len(list_intersect(words[start + 1 : start + 47 + longest], wanted))
               / list_unique(wanted) AS containment, start
    FROM (SELECT *, unnest(range(0, len(words), 48)) AS start FROM split, templates
          WHERE len(list_intersect(words, wanted)) >= least_share * list_unique(wanted))
    WHERE containment >= least_share)
SELECT doc_id, len(words) AS n_words, count(*) FILTER (is_base) AS n_base,
       min(word) FILTER (is_base) AS first_word, max(word) FILTER (is_base) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (is_base), '') AS base_labels,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels,
       coalesce(max(containment), 0) AS score
FROM split LEFT JOIN matches USING (doc_id) GROUP BY ALL"""

URL_VERDICTS = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
urls AS (
    SELECT page_id, {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT DISTINCT ON (page_id) page_id, host, path, rule_host || rule_path AS rule,
       coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
ORDER BY length(rule) DESC"""
