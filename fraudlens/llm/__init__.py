"""Preparing text for language-model training: filtering, matching, masking,
mixing and encoding documents at corpus scale."""
