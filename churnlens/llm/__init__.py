"""Operators that prepare text, chats, web pages and vectors for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables.
"""
