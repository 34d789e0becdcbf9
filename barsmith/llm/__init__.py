"""Operations for preparing language-model training data: cleaning, scoring, deduplicating,
searching, tokenising and packing documents."""
