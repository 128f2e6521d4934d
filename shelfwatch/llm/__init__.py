"""Operators that turn raw text, chats and embeddings into training data for language models."""
