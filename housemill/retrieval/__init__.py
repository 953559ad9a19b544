"""Listing search for the chatbot: documents, encoders, nearest neighbours and prompts."""
