"""Operations for preparing text corpora: cleaning, deduplication and packing."""
