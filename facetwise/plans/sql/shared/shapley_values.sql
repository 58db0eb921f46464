-- Seven rows per row of `subject`. A set of inputs (a bit pattern) gets a leaf's value, times the
-- covers of the other inputs, if the stone agrees with the leaf on all inputs of the set.
WITH inputs AS MATERIALIZED ($filled_inputs),
leaves AS MATERIALIZED ($leaf_boxes),
worths AS MATERIALIZED (
    SELECT node_id, subset, bit_count(subset)::INT AS size,
        leaf_value * list_product(list_transform(covers, lambda cover,
            i: if(subset >> (i - 1) & 1 = 1, 1, cover))) AS worth
    FROM (SELECT *, unnest(range(128)) AS subset FROM leaves)
),
terms AS (
    SELECT node_id, subset, no, worth / 5040 * if(
        subset >> no & 1 = 1, factorial(greatest(size - 1, 0)) * factorial(7 - size),
        -factorial(size) * factorial(greatest(6 - size, 0))
    )::DOUBLE AS term
    FROM (SELECT *, unnest(range(7)) AS no FROM worths)
),
by_agreement AS (
    PIVOT (FROM terms JOIN range(128) AS patterns(agreement) ON subset & agreement = subset)
    ON no IN (0 AS p0, 1 AS p1, 2 AS p2, 3 AS p3, 4 AS p4, 5 AS p5, 6 AS p6)
    USING sum(term) GROUP BY node_id, agreement
),
agreements AS MATERIALIZED (
    SELECT id, node_id, ($agreement) AS agreement FROM inputs JOIN leaves ON true
),
parts AS (
    SELECT id, [sum(p0), sum(p1), sum(p2), sum(p3), sum(p4), sum(p5), sum(p6)] AS parts
    FROM agreements JOIN by_agreement USING (node_id, agreement)
    GROUP BY id
)
SELECT
    inputs.*, parts, (SELECT sum(worth) FROM worths WHERE subset = 0) AS base_value,
    unnest($input_names) AS input_name, unnest(range(7)) AS input_no,
    unnest([i0, i1, i2, i3, i4, i5, i6]) AS value, unnest(parts) AS part
FROM inputs JOIN parts USING (id)
