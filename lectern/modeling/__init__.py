"""Learned views of the gradebooks: fail risk and score-profile clusters."""
