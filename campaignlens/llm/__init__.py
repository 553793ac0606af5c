"""Operations of a training-data pipeline over document, page and embedding tables."""
