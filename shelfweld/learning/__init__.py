"""Models that replace hand-tuned matching rules and impute missing catalog values."""
