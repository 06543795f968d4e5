"""DataFrame-to-DataFrame operators; they chain with ``DataFrame.transform``."""
