WITH pieces AS (
    SELECT doc_id, lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT doc_id, coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
sizes AS (SELECT lang, CAST(sum(len(words)) AS bigint) AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, run, count(*) AS f, min(doc_id) AS first_doc_id
    FROM (
        SELECT doc_id, lang, unnest([words[i : i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS run
        FROM pieces, range(1, 5) AS lengths(k)
    )
    GROUP BY lang, run HAVING f >= 30
),
cuts AS (SELECT *, run[:k] AS head, run[k + 1 :] AS tail FROM frequent, range(1, 4) AS places(k) WHERE k < len(run)),
candidates AS (
    SELECT c.lang, c.run, c.first_doc_id, c.f AS a, h.f AS l, t.f AS r,
        CAST(2000000 * CAST(c.f AS hugeint) // (h.f + t.f) AS bigint) AS score
    FROM cuts c JOIN frequent h ON h.lang = c.lang AND h.run = c.head
        JOIN frequent t ON t.lang = c.lang AND t.run = c.tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.run ORDER BY score, k) = 1
),
enclosed AS (
    SELECT lang, run[i:j] AS run, a FROM candidates, range(1, 5) AS firsts(i), range(1, 5) AS lasts(j)
    WHERE i < j AND j <= len(candidates.run) AND j - i + 1 < len(candidates.run)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(run, ' ')) AS rank,
    array_to_string(run, ' ') AS phrase, a, l, r, n, score, first_doc_id
FROM candidates c JOIN sizes USING (lang)
WHERE NOT EXISTS (SELECT 1 FROM enclosed e WHERE e.lang = c.lang AND e.run = c.run AND 100 * e.a >= 80 * c.a)
QUALIFY rank <= 2000
