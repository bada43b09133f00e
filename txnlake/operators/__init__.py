"""DataFrame steps of the lake: refine, features, marts, quality, scoring, models, audit."""
