"""The delivery-records preset and the layers built from the operators: bronze batches,
validation report, silver cleaning, gold stacking and the gold summaries."""
