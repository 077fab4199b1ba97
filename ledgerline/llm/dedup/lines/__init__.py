"""Near-duplicate line removal using an exact set-similarity join.

With each line's tokens sorted by ascending frequency, two similar lines must share a token in
their prefixes. Only those prefix tokens are shuffled, without any text. Length, positional and
bitmap filters narrow the lines down to candidates that may have a match. Tokens are then fetched
for the candidates only, to verify the Jaccard similarity.

One earlier match is enough to remove a line, so every search stops at its first match. This avoids
generating a quadratic number of pairs for a line with many variants.

Everything runs in SQL by default. Use ``arrow_filters`` to generate candidates with less CPU time.
"""
