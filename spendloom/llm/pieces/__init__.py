"""SentencePiece encoding and decoding using a batched Viterbi search in NumPy."""
