"""DuckDB reference queries for the corpus job results that can be expressed in SQL."""

BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, md5(text) AS version,
        regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id, version, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM words WHERE len(words) > 0
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, version) AS item_shingles FROM shingles WHERE is_item
)
SELECT d.id AS doc_id, i.id AS item_id, item_shingles, count(*) AS shared_shingles,
    count(*) / item_shingles AS containment
FROM shingles d JOIN items i USING (shingle)
WHERE NOT d.is_item
GROUP BY d.id, d.version, i.id, i.version, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
"""

LINE_DEDUP = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''
), lines AS (
    SELECT doc_id, unnest(range(len(parts)))::INTEGER AS n, unnest(parts) AS line FROM split
), trimmed AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS core FROM lines
), windows AS (
    SELECT *, core || chr(10) || lead(core) OVER own || chr(10) || lead(core, 2) OVER own AS three
    FROM trimmed WINDOW own AS (PARTITION BY doc_id ORDER BY n)
), repeats AS (
    SELECT *, coalesce(strlen(three) > 2, false)
        AND row_number() OVER (PARTITION BY three ORDER BY doc_id, n) > 1 AS later
    FROM windows
), marked AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY n ROWS 2 PRECEDING) AS gone
    FROM repeats
), runs AS (
    SELECT doc_id, n, n - row_number() OVER (PARTITION BY doc_id ORDER BY n) AS run
    FROM marked WHERE gone
), spans AS (
    SELECT doc_id, list(span ORDER BY span) AS removed_spans
    FROM (
        SELECT doc_id, {'start': min(n), 'end': max(n) + 1} AS span FROM runs GROUP BY doc_id, run
    )
    GROUP BY doc_id
), rest AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_removed,
        string_agg(line, chr(10) ORDER BY n) FILTER (NOT gone) AS remaining
    FROM marked GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
    coalesce(removed_spans, []) AS removed_spans, coalesce(remaining, '') AS text
FROM documents LEFT JOIN rest USING (doc_id) LEFT JOIN spans USING (doc_id)
"""

EXACT_DEDUP = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[ \t-\r]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW ranked AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""

CHAT_FORMAT = r"""
WITH messages AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
), pieces AS (
    SELECT *, text || '<|im_end|>' || chr(10) AS body,
        '<|im_start|>' || role || chr(10) || body AS piece, sha256(sha256(role) || text) AS digest
    FROM messages
), placed AS (
    SELECT *, (sum(length(piece)) OVER (PARTITION BY conv_id ORDER BY turn, digest))::BIGINT AS stop
    FROM pieces
), chats AS (
    SELECT conv_id, count(*) AS n_turns, string_agg(digest, '' ORDER BY stop) AS trail,
        string_agg(piece, '' ORDER BY stop) AS text,
        list({'start': stop - length(body), 'end': stop} ORDER BY stop)
            FILTER (role = 'assistant') AS spans
    FROM placed GROUP BY conv_id
)
SELECT conv_id, 0::BIGINT AS part, n_turns, text, coalesce(spans, []) AS trained_spans
FROM chats
WHERE NOT EXISTS (
    FROM chats other
    WHERE other.trail[:64] = chats.trail[:64] AND starts_with(other.trail, chats.trail)
        AND (other.n_turns > chats.n_turns OR other.conv_id < chats.conv_id)
)
"""

# The first four columns of the source mix. Words per unit of weight are found by binary search.
MIX_TARGETS = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), search(step, level, stride) AS (
    SELECT 0, 0::DOUBLE, max(source_size)::DOUBLE FROM sources
    UNION ALL
    SELECT step + 1, level + stride * (
        SELECT sum(least(2 * source_size, weight * (level + stride))) <= 1.5 * sum(source_size)
        FROM sources
    )::INTEGER, stride / 2
    FROM search WHERE step < 60
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(level) FROM search)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

# The columns of the perplexity scores that do not depend on the smoothed model.
UNIGRAM_BASELINE = r"""
WITH RECURSIVE crc(doc_id, digits, step, state) AS (
    SELECT doc_id, doc_id::VARCHAR, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, digits, step + 1,
        xor(state >> 1, (xor(state, ascii(digits[step // 8 + 1]) >> (step % 8)) & 1) * 3988292384)
    FROM crc WHERE step < 8 * length(digits)
), folds AS (
    SELECT doc_id, xor(state, 4294967295) % 7 = 2 AS held_out
    FROM crc WHERE step = 8 * length(digits)
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^ \t-\r]+'
    ), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen + 1), 0) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
