"""Text operators for preparing training corpora, over tables of documents."""
