"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests to verify results."""

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id, list_dot_product(asked.vector, offered.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors offered ON len(offered.vector) = len(asked.vector)
    WHERE asked.vec_id % 50 = 0 AND offered.vec_id <> asked.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda start: array_to_string(words[start + 1:start + 5], ' '))) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member)
SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest(list_transform(
              range(len(words) - size + 1), lambda start: array_to_string(words[start + 1:start + size], ' '))) phrase
          FROM pieces, range(1, 6) sizes(size))
    GROUP BY lang, phrase HAVING f >= 100),
cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM counts),
weakest AS (
    SELECT cuts.lang, cuts.phrase, cuts.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
WHERE NOT EXISTS (
    FROM counts longer
    WHERE longer.lang = weakest.lang AND longer.f = a AND longer.phrase <> weakest.phrase
      AND contains(' ' || longer.phrase || ' ', ' ' || weakest.phrase || ' '))
QUALIFY rank <= 2000"""
