"""Operations of a training-data pipeline: deduplication, filtering, tokenising, packing and scoring."""
