-- The quantile step / steps of the list `sorted`, with its position in whole-number arithmetic.
sorted[(len(sorted) - 1) * step // steps + 1] + ((len(sorted) - 1) * step % steps) / steps * (
    sorted[((len(sorted) - 1) * step + steps - 1) // steps + 1] - sorted[(len(sorted) - 1) * step // steps + 1]
)
