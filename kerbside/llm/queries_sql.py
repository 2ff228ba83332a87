"""DuckDB statements of what the corpus queries return, written without their methods."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_GAP = r"[\x20\x09-\x0D]*"
_LOWER = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLACED = "SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM worded"


def _ngram_sql(width: int) -> str:
    """So many words from each placed one on; null where its text has fewer left."""
    ahead = (
        f"lead(word, {n}) OVER (PARTITION BY doc_id ORDER BY i)" for n in range(width)
    )
    return " || ' ' || ".join(ahead)


SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WORDS.format(_LOWER)} AS words FROM documents),
shingles AS (
    FROM (SELECT doc_id, {_ngram_sql(4)} AS shingle FROM ({_PLACED})) WHERE shingle IS NOT NULL
    UNION SELECT doc_id, array_to_string(words, ' ') FROM worded WHERE len(words) BETWEEN 1 AND 3),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.size + b.size - n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""

QUALITY_RULES = f"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format("text")} AS words FROM documents),
runs AS (
    SELECT doc_id, i, count(run) OVER (PARTITION BY doc_id, run) AS uses
    FROM (SELECT doc_id, i, {_ngram_sql(3)} AS run FROM ({_PLACED}))),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeat_words
    FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS place FROM runs WHERE uses > 1) GROUP BY ALL),
lined AS (
    SELECT doc_id, count(*) AS lines, count(*) - count(DISTINCT line) AS dup_lines,
        avg(regexp_matches(line, '^{_GAP}[-*•‣◦]')::INT) AS bullets,
        avg(regexp_matches(line, '([.][.][.]|…){_GAP}$')::INT) AS teasers
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM worded)
    WHERE len({_WORDS.format("line")}) > 0 GROUP BY ALL),
measured AS (
    SELECT *, len(words) AS n_words,
        length(regexp_replace(text, '{_GAP}', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(text, '[0-9[:punct:]]')) AS signs,
        len(regexp_extract_all(text, '[A-Z]')) AS capitals,
        len(regexp_extract_all(text, '[a-z]')) AS small_letters,
        coalesce(dup_lines, 0) AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words
    FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN lined USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * n_dup_lines <= lines AND word_chars BETWEEN 3 * n_words AND 10 * n_words
        AND 10 * n_symbols <= n_words AND 2 * signs <= word_chars
        AND capitals <= greatest(small_letters, length(text) / 4)
        AND bullets <= 0.9 AND teasers <= 0.3 AS kept
FROM measured
"""

SUBSTRING_DEDUP = f"""
WITH worded AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
placed AS (SELECT *, {_ngram_sql(13)} AS passage FROM ({_PLACED})),
judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS recurs
    FROM placed),
covered AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY i ROWS 12 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def conversation_digests_sql(conversations: str) -> str:
    """The digests of a table or subquery of ``conversations``."""
    return f"""
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn, role, text) AS place
    FROM {conversations}),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY place) AS transcript,
        string_agg(if(speaker = 'assistant', said, ''), '' ORDER BY place) AS loss
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256,
    length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
    length(transcript) + 18 * n_turns
        + len(regexp_extract_all(transcript, '<\\\\*(turn|text|/turn)>')) AS formatted_chars
FROM joined
"""


CHAT_DIGESTS = conversation_digests_sql("conversations")


def training_triples(embeddings: str) -> str:
    """The hard negatives in a table or subquery of ``embeddings``."""
    return f"""
WITH usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM {embeddings}
    WHERE label IS NOT NULL
        AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT a.vec_id AS anchor_id, b.vec_id AS id, a.label = b.label AS is_peer,
        list_dot_product(a.vector, b.vector)::BIGINT AS score
    FROM usable a JOIN usable b ON a.vec_id % 50 = 0 AND a.vec_id <> b.vec_id),
positives AS (
    FROM scored WHERE is_peer
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5)
SELECT anchor_id, p.id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.id ORDER BY n.score DESC, n.id)::INT AS rank,
    n.id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_peer AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""


HARD_NEGATIVES = training_triples("embeddings")

WORD_OCCURRENCES = f"""
SELECT doc_id, unnest(regexp_extract_all({_LOWER}, '[A-Za-zÀ-ÿ]+')) AS word FROM documents
"""


def spelling_variants_sql(occurrences: str) -> str:
    """The spelling variants among the words of a statement of ``occurrences``."""
    return f"""
WITH RECURSIVE
words AS (
    SELECT word, count(*) AS n FROM ({occurrences}) WHERE length(word) >= 7
    GROUP BY word HAVING n >= 2),
gapped AS (
    SELECT word, i, word[:i - 1] || word[i + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS i FROM words)),
near AS (
    SELECT a.word, b.word AS other
    FROM gapped a JOIN gapped b USING (i, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM gapped
    UNION SELECT rest, word FROM gapped),
best AS (
    SELECT near.word, count(*) AS n_near, max(n) AS top_n,
        first(other ORDER BY n DESC, other) AS top
    FROM near JOIN words ON words.word = other GROUP BY ALL),
formed AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
        if(top_n >= 10 * n, top, NULL) AS form, if(top_n >= 10 * n, top_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)),
chains AS (
    SELECT word, word AS reached, 0 AS steps FROM formed
    UNION ALL SELECT chains.word, form, steps + 1
    FROM chains JOIN formed ON formed.word = reached WHERE form IS NOT NULL)
SELECT word, form, root, n, n_near, form_n
FROM formed
JOIN (SELECT word, arg_max(reached, steps) AS root FROM chains GROUP BY word) USING (word)
"""


SPELLING_VARIANTS = spelling_variants_sql(WORD_OCCURRENCES)
