WITH cents AS (
    SELECT measure, plain_offer AS offer, target, (100 * x)::DOUBLE AS x FROM measures
    WHERE x IS NOT NULL AND plain_offer IS NOT NULL AND measure NOT IN ('age', 'number_of_dependents', 'satisfaction_score', 'cltv')
), quartiles AS (
    SELECT measure, offer, target, quantile_cont(x, 0.25) AS low, median(x) AS middle, quantile_cont(x, 0.75) AS high FROM cents GROUP BY ALL
)
SELECT measure, offer, target, count(*) AS n, low / 100 AS q1, middle / 100 AS median, high / 100 AS q3,
       min(x) FILTER (inside) / 100 AS whisker_low, max(x) FILTER (inside) / 100 AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, x BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside FROM cents JOIN quartiles USING (measure, offer, target))
GROUP BY measure, offer, target, low, middle, high
