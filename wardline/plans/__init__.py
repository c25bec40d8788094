"""The end-to-end pipeline from raw files to published summaries, run as a single job or as resumable stages."""
