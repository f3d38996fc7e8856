"""Operations of a large-scale training-data pipeline over text tables."""
