"""Distributed training and scoring of classifiers, with and without privacy."""
