"""Operations on large text collections for preparing training data."""
